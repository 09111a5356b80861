"""Row-by-row Python reference implementations that produce the expected rows for jobs with no SQL equivalent."""

import itertools
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from urllib.parse import urlsplit

from lineloom.plans.lineage_graph import WATCHED_URIS
from lineloom.sql_versions import load_job_sql
from tests.compare import open_tables

SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\r\n]*|/\*.*?\*/|'[^']*'|((?:`[^`]*`|"[^"]*"|[\w.])+|\S)""", re.DOTALL
)
CLAUSE_KEYWORDS = {
    "where",
    "group",
    "order",
    "having",
    "limit",
    "union",
    "select",
    "values",
    "set",
    ";",
}
TARGET_PREFIX_KEYWORDS = set(
    "or replace temp temporary materialized table view if not exists into overwrite".split()
)


class InputTables:
    def __init__(self, data_dir: str) -> None:
        self.connection = open_tables(data_dir)

    def rows(self, source: str) -> list[dict]:
        """Return the rows of a table, or the result of a job's SQL statement."""
        result = self.connection.sql(load_job_sql().get(source, f"FROM {source}"))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def by(self, table: str, key: str) -> dict:
        return {
            row[key]: row for row in sorted(self.rows(table), key=lambda row: row[key])
        }


def load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_list(value) -> list:
    return value if isinstance(value, list) else []


def is_number(value) -> bool:
    return type(value) in (int, float)


def extract_table_references(
    sql: str | None, default_schema: str | None
) -> set[tuple[str, str]] | None:
    """Scan SQL tokens for (role, table) pairs. Return None if the SQL is null or cannot be parsed."""
    if sql is None:
        return None
    tokens = [token for token in SQL_TOKEN_PATTERN.findall(sql) if token] + [";"] * 3
    words = [token.lower() for token in tokens]
    scopes = [{"query": True, "clause": None}]
    references = set()
    cte_names = set()
    for i, word in enumerate(words[:-3]):
        scope, role = scopes[-1], None
        if word == "(":
            scopes.append({"query": words[i + 1] in ("select", "with"), "clause": None})
        elif word == ")" and len(scopes) > 1:
            scopes.pop()
        elif word == "with" or (word == "," and scope["clause"] == "with"):
            name_index = i + 1 + (words[i + 1] == "recursive")
            if words[name_index + 1] != "as":
                return None
            cte_names.add(tokens[name_index])
            scope["clause"] = "with"
        elif word == "from" and scope["query"] and words[i - 1] != "distinct":
            scope["clause"], role = "from", "input"
        elif word == "join" or (word == "," and scope["clause"] == "from"):
            role = "input"
        elif word == "into":
            scope["clause"], role = None, "output"
        elif word in CLAUSE_KEYWORDS:
            scope["clause"] = None
        if (
            role
            and re.match(r'[\w`"]', tokens[i + 1])
            and (role == "output" or words[i + 2] != "(")
        ):
            references.add((role, tokens[i + 1].replace("`", "")))
    if any(name.count(".") > 2 for _, name in references):
        return None
    prefix = f"{default_schema}." if default_schema else ""
    return {
        (role, name if "." in name else prefix + name)
        for role, name in references
        if name not in cte_names
    }


def query_log_lineage(data: InputTables):
    for query_id, query in data.by("query_log", "query_id").items():
        references = extract_table_references(
            query["sql_text"], query["default_schema"]
        )
        yield from (
            (query_id, *pair)
            for pair in ({("error", "")} if references is None else references)
        )


def extract_statement_edges(
    sql: str | None, default_schema: str | None
) -> set[tuple[str, str]]:
    """Extract (source, target) edges per statement, rewriting each so that its target table follows INTO."""
    edges = set()
    for _, statement in itertools.groupby(
        filter(None, SQL_TOKEN_PATTERN.findall(sql or "")), ";".__eq__
    ):
        tokens = list(statement)
        words = [token.lower() for token in tokens]
        if words[0] == "merge" and "using" in words:
            tokens[words.index("using")] = "from"
        if words[0] in ("create", "update", "merge") or (
            "insert",
            "overwrite",
        ) in itertools.pairwise(words):
            verb_index = words.index("insert") if words[0] == "with" else 0
            target_index = next(
                i
                for i in range(verb_index + 1, len(words))
                if words[i] not in TARGET_PREFIX_KEYWORDS
            )
            tokens[verb_index + 1 : target_index] = ["into"]
        references = extract_table_references(" ".join(tokens), default_schema) or ()
        edges |= {
            (a[1], b[1])
            for a, b in itertools.product(references, references)
            if (a[0], b[0]) == ("input", "output")
        }
    return edges


def aggregate_table_flows(queries_by_id: dict):
    queries_by_edge = defaultdict(list)
    for query in queries_by_id.values():
        for edge in extract_statement_edges(query["sql_text"], query["default_schema"]):
            queries_by_edge[query["data_source"], *edge].append(query)
    for edge, queries in queries_by_edge.items():
        users = {query["user_name"] for query in queries} - {None}
        yield *edge, len(queries), len(users), max(
            query["executed_at"] for query in queries
        )


def query_table_flows(data: InputTables):
    return aggregate_table_flows(data.by("query_log", "query_id"))


def script_table_flows(data: InputTables):
    return aggregate_table_flows(data.by("script_log", "script_id"))


def table_usage(data: InputTables):
    queries = data.by("query_log", "query_id")
    accesses_by_table = defaultdict(list)
    for query_id, role, name in query_log_lineage(data):
        if role != "error":
            accesses_by_table[queries[query_id]["data_source"], name].append(
                queries[query_id] | {"role": role}
            )
    read_counts = {
        table: sum(row["role"] == "input" for row in accesses)
        for table, accesses in accesses_by_table.items()
    }
    for (source, name), accesses in accesses_by_table.items():
        read_count = read_counts[source, name]
        yield (
            source,
            name,
            *[None, None, *name.split(".")][-3:],
            read_count,
            len(accesses) - read_count,
            len({row["user_name"] for row in accesses} - {None}),
            max(row["executed_at"] for row in accesses),
            1
            + sum(
                other[0] == source and count > read_count
                for other, count in read_counts.items()
            ),
        )


def task_sql_lineage(data: InputTables):
    field_counts = {
        tuple(row.values())[:4]: row["field_count"]
        for row in data.rows("table_schemas")
    }
    rows = set()
    for task in data.rows("task_instances"):
        scheme = {"PostgresOperator": "postgres", "SnowflakeOperator": "snowflake"}.get(
            task["operator_class"]
        )
        if not scheme or task["conn_uri"] is None:
            continue
        uri = urlsplit(task["conn_uri"])
        namespace = f"{scheme}://{uri.hostname}" + (
            f":{uri.port}" if scheme == "postgres" else ""
        )
        query_id = task["query_ids"][0] if len(task["query_ids"] or ()) == 1 else None
        for role, name in extract_table_references(task["sql_text"], "public") or ():
            parts = [task["database_name"] or uri.path[1:], *name.split(".")[-2:]]
            parts = [part.upper() if scheme == "snowflake" else part for part in parts]
            if field_count := field_counts.get((namespace, *parts)):
                field_count = field_count if role == "output" else 0
                rows.add(
                    (
                        task["instance_id"],
                        role,
                        namespace,
                        ".".join(parts),
                        field_count,
                        query_id,
                    )
                )
    return rows


def validation_run_events(data: InputTables):
    for validation_id, row in data.by("validation_results", "validation_id").items():
        datasets = set()
        if row["file_path"] is not None:
            url = urlsplit(row["file_path"])
            datasets.add(
                (f"{url.scheme}://{url.hostname}" if url.hostname else "file", url.path)
            )
        elif row["source_url"] is not None:
            url = urlsplit(row["source_url"])
            names = (
                [[row["table_schema"], row["table_name"]]] if row["table_name"] else []
            )
            if row["custom_sql"] is not None:
                references = extract_table_references(row["custom_sql"], None) or ()
                names = [
                    name.split(".")[-2:] for role, name in references if role == "input"
                ]
            for parts in names:
                if url.scheme == "bigquery":
                    datasets.add(
                        ("bigquery", f"{url.hostname}.{url.path[1:]}.{parts[-1]}")
                    )
                else:
                    datasets.add(
                        (
                            f"{url.scheme}://{url.hostname}",
                            ".".join(filter(None, parts)),
                        )
                    )
        results = as_list(load(row["results_json"]))
        job_name = row["job_name"] or f"{row['suite_name']}.{row['batch_id']}"
        failure_count = sum(
            get_nested(result, "success") is False for result in results
        )
        for dataset in datasets:
            yield validation_id, *dataset, job_name, row["validated_at"], len(
                results
            ), failure_count


def validation_metrics(data: InputTables):
    metric_names = {
        "unique_value_count": "distinctCount",
        "min": "min",
        "max": "max",
        "sum": "sum",
    }
    for validation_id, row in data.by("validation_results", "validation_id").items():
        metric_groups = {}
        for element in as_list(load(row["results_json"])):
            expectation_type = str(
                get_nested(element, "expectation_config", "expectation_type")
            )
            column = get_nested(element, "expectation_config", "kwargs", "column")
            column = (
                column
                if column is None or isinstance(column, str)
                else json.dumps(column)
            )
            observed = get_nested(element, "result", "observed_value")
            statistic = expectation_type.removeprefix("expect_column_").removesuffix(
                "_to_be_between"
            )
            if expectation_type in (
                "expect_table_row_count_to_be_between",
                "expect_table_row_count_to_equal",
            ):
                metric_groups["", "rows"] = {"rowCount": observed}
            elif column and statistic == "values_to_not_be_null":
                metric_groups[column, statistic] = {
                    "nullCount": get_nested(element, "result", "unexpected_count")
                }
            elif column and statistic in metric_names:
                metric_groups[column, statistic] = {metric_names[statistic]: observed}
                if statistic == "sum":
                    metric_groups[column, statistic]["count"] = get_nested(
                        element, "result", "element_count"
                    )
            elif column and statistic == "quantile_values":
                pairs = zip(
                    as_list(get_nested(observed, "quantiles")),
                    as_list(get_nested(observed, "values")),
                )
                metric_groups[column, statistic] = {
                    f"quantile_{Decimal(str(q)).normalize():f}": value
                    for q, value in pairs
                    if is_number(q)
                }
        for (column, _), values in metric_groups.items():
            for metric, value in values.items():
                if is_number(value):
                    yield validation_id, column, metric, float(value)


def sanitize_jdbc_url(url: str | None) -> str | None:
    if not (url or "").startswith("jdbc:"):
        return None
    url = re.sub(r"[A-Za-z0-9_%]+//?[A-Za-z0-9_%]*@", "@", url[5:])
    url = re.sub(r"([/|,])[A-Za-z0-9_%]+:?[A-Za-z0-9_%]*@", r"\1", url)
    return re.sub(
        r"(?i)(?<=[?,;&:)=])\(?(?:user|username|password)=[^;&,)]+(?:[;&)]|$)", "", url
    )


def sanitize_jdbc_urls(data: InputTables):
    for node in data.rows("command_log"):
        if (
            sanitized_url := sanitize_jdbc_url(get_nested(node, "node_options", "url"))
        ) is not None:
            yield node["execution_id"], node["node_pos"], sanitized_url


def connector_dataset_names(data: InputTables):
    for node in data.rows("command_log"):
        get_option, namespace, names = (node["node_options"] or {}).get, None, []
        if node["provider"] == "kafka":
            namespace = (
                "kafka://"
                + (get_option("kafka.bootstrap.servers") or "")
                .split(",")[0]
                .split("://")[-1]
            )
            assignments = load(get_option("assign"))
            names = [
                get_option("subscribe"),
                get_option("topic"),
                *(assignments if isinstance(assignments, dict) else ()),
            ]
        elif node["provider"] == "bigquery":
            namespace, names = "bigquery", [get_option("table")]
        elif node["provider"] == "jdbc":
            qualified_name = node["table_name"] and ".".join(
                filter(None, (node["db_name"], node["table_name"]))
            )
            namespace, names = sanitize_jdbc_url(get_option("url")), [
                qualified_name or get_option("dbtable") or "COMPLEX"
            ]
        elif node["provider"] == "sqldw" and (table := get_option("dbtable")):
            if match := re.search(
                "jdbc:([^;]*).*?database=([^;]*)", get_option("url") or ""
            ):
                table = (
                    table.replace('"', "") if table[0] == table[-1] == '"' else table
                )
                namespace, names = f"{match[1]};database={match[2]};", [
                    "COMPLEX" if table[0] == "(" else table
                ]
        if namespace is not None:
            yield from (
                (node["execution_id"], node["node_pos"], namespace, name)
                for name in set(names) - {None}
            )


def to_snake_case(text: str) -> str:
    pattern = (
        r"[\s\-_]?((?<=.)[A-Z](?=[a-z\s\-_])|(?<=[^A-Z])[A-Z]|((?<=[\s\-_])[a-z\d]))"
    )
    return re.sub(pattern, r"_\1", text, flags=re.ASCII).lower()


def rdd_job_names(data: InputTables):
    plans = defaultdict(list)
    for node in sorted(data.rows("command_log"), key=lambda node: node["node_pos"]):
        plans[node["execution_id"]].append(node)

    def build_name(node: dict, plan: list[dict]) -> str:
        children = [
            child
            for child in plan
            if child["parent_pos"] == node["node_pos"] < child["node_pos"]
        ]
        label, node_class = node["rdd_name"], node["node_class"]
        if (
            label is None
            or (
                node_class == "HadoopRDD"
                and any(label in path for path in node["paths"] or () if path)
            )
            or (
                node_class == "MapPartitionsRDD"
                and children
                and children[0]["rdd_name"] == label
            )
        ):
            label = to_snake_case(re.sub(r"RDD\d*$", "", node_class))
        suffix = "_".join(build_name(child, plan) for child in children)
        return (
            label
            if not children
            else suffix if suffix.startswith(label) else f"{label}_{suffix}"
        )

    for execution_id, plan in plans.items():
        if plan[0]["node_pos"] == 0 and re.search(r"RDD\d*$", plan[0]["node_class"]):
            yield execution_id, to_snake_case(
                f"{plan[0]['app_name'] or 'unknown'}.{build_name(plan[0], plan)}"
            )


def command_run_events(data: InputTables):
    job_names = dict(rdd_job_names(data))
    totals = Counter()
    for task in data.by("stage_metrics", "task_id").values():
        for metric in ("records_written", "bytes_written"):
            if task[metric] is not None:
                totals[task["execution_id"], metric] += task[metric]
    for root in data.rows("command_log WHERE node_pos = 0"):
        execution_id = root["execution_id"]
        name = job_names.get(
            execution_id,
            f"{to_snake_case(root['app_name'] or 'unknown')}.{to_snake_case(root['node_class'])}",
        )
        if root["started_at"]:
            yield execution_id, "START", root["started_at"], name, None, None, None
        if root["ended_at"]:
            end_type, error = (
                ("FAIL", root["error_message"])
                if root["job_result"] == "JobFailed"
                else ("COMPLETE", None)
            )
            output_metrics = [
                totals.get((execution_id, metric))
                for metric in ("records_written", "bytes_written")
            ]
            yield execution_id, end_type, root["ended_at"], name, error, *output_metrics


def canonical(namespace: str, name: str) -> tuple[str, str]:
    if uri_match := re.fullmatch(r"(\w+://[^/]*)(.*)", name):
        namespace, name = uri_match.groups()
    namespace = re.sub(
        "://.*@", "://", re.sub("^postgresql://", "postgres://", namespace)
    )
    if namespace.startswith(("s3://", "gs://", "hdfs://")):
        name = name.rstrip("/")
        name = name.removeprefix("/") if name.count("/") == 1 else name
    return namespace, name.upper() if namespace.startswith("snowflake://") else name


def flatten_event_json(data: InputTables):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "list",
    }
    for row in data.rows("event_inbox"):
        document = load(row["payload"])
        stack = [("$", document)] if isinstance(document, dict) else []
        while stack:
            path, value = stack.pop()
            if value and isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif value and isinstance(value, list):
                for i, element in enumerate(value):
                    name = get_nested(element, "name")
                    stack.append(
                        (f"{path}[{name if isinstance(name, str) else i}]", element)
                    )
            elif is_number(value):
                yield row["inbox_id"], path, "number", None, float(value)
            else:
                text = {str: value, bool: json.dumps(value)}.get(type(value))
                yield row["inbox_id"], path, type_names[type(value)], text, None


def matches(expected, actual) -> bool:
    if expected == "{{ any(result) }}":
        return True
    if expected == "{{ is_datetime(result) }}":
        try:
            return bool(datetime.fromisoformat(actual)) and "T" in actual
        except (TypeError, ValueError):
            return False
    if isinstance(expected, dict):
        keys = expected.keys() - {"runId", "producer"}
        return isinstance(actual, dict) and all(
            key in actual and matches(expected[key], actual[key]) for key in keys
        )
    if isinstance(expected, list):
        if not isinstance(actual, list) or len(actual) != len(expected):
            return False
        for expected_item, actual_item in zip(expected, actual):
            if (name := get_nested(expected_item, "name")) is not None:
                actual_item = next(
                    (
                        element
                        for element in actual
                        if get_nested(element, "name") == name
                    ),
                    None,
                )
            if not matches(expected_item, actual_item):
                return False
        return True
    return expected == actual and is_number(expected) == is_number(actual)


def _check_expected_events(data: InputTables, find_candidates):
    received = [
        (inbox_id, load(row["payload"]))
        for inbox_id, row in data.by("event_inbox", "inbox_id").items()
    ]
    for row in data.rows("expected_events"):
        document = load(row["document"])
        inbox_id, payload = [*find_candidates(row, document, received), (None, None)][0]
        if not isinstance(document, dict):
            outcome = "invalid"
        elif inbox_id is None:
            outcome = "missing"
        elif document.get("eventType") != payload.get("eventType"):
            outcome = "wrong_order"
        else:
            outcome = "match" if matches(document, payload) else "mismatch"
        yield row, inbox_id, outcome


def golden_event_check(data: InputTables):
    def get_join_key(document) -> list:
        return [get_nested(document, "eventType"), get_nested(document, "job", "name")]

    def find_candidates(_, document, received):
        return [
            event
            for event in received
            if None not in get_join_key(document)
            and get_join_key(event[1]) == get_join_key(document)
        ]

    return [
        (row["expected_id"], *result)
        for row, *result in _check_expected_events(data, find_candidates)
    ]


def golden_ordered_check(data: InputTables):
    def find_candidates(row, _, received):
        return [
            event
            for event in received
            if get_nested(event[1], "job", "name") == row["job_name"]
        ][row["event_pos"] :]

    results = _check_expected_events(data, find_candidates)
    return [
        (row["expected_id"], row["job_name"], row["event_pos"], *result)
        for row, *result in results
    ]


def parse_folder_dataset(folder: str) -> tuple[str, str]:
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([^:/]+):)?(?://([^/]*))?(.*)", folder
    ).groups()
    path = path.rstrip("/") or path[:1]
    if not scheme:
        return "file", path
    return f"{scheme}://{authority}" if authority else scheme, (
        path.removeprefix("/") if path.count("/") == 1 else path
    )


def whole(value) -> int | None:
    return value if type(value) is int else None


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def load_history_records(data: InputTables) -> dict[str, dict[str, dict]]:
    """Group Spark history records by application and listener event type, keeping the first record per id."""
    id_paths = {
        "SQLExecution": ["executionId"],
        "Job": ["Job ID"],
        "Task": ["Task Info", "Task ID"],
    }
    applications = defaultdict(lambda: defaultdict(dict))
    for row in data.by("spark_history", "line_id").values():
        record = load(row["line"])
        if match := re.search(
            r"SparkListener((Application|SQLExecution|Job|Task)(Start|End))$",
            str(get_nested(record, "Event")),
        ):
            record_id = (
                whole(get_nested(record, *id_paths[match[2]]))
                if match[2] in id_paths
                else 0
            )
            if record_id is not None:
                applications[row["app_id"]][match[1]].setdefault(record_id, record)
    return applications


def spark_history_lineage(data: InputTables):
    write_command = "Execute InsertIntoHadoopFsRelationCommand"
    for app_id, records in load_history_records(data).items():
        for execution_id, start in records["SQLExecutionStart"].items():
            nodes, input_paths, outputs = (
                [start.get("sparkPlanInfo")],
                [],
                defaultdict(bool),
            )
            for node in nodes:
                nodes += as_list(get_nested(node, "children"))
                input_paths += (
                    str(get_nested(node, "metadata", "Location"))
                    .partition("[")[2]
                    .removesuffix("]")
                    .split(", ")
                )
                target = (
                    str(get_nested(node, "simpleString"))
                    .partition(f"{write_command} ")[2]
                    .partition(", ")[0]
                )
                if target and node.get("nodeName") == write_command:
                    outputs[parse_folder_dataset(target)] |= (
                        ", Overwrite," in node["simpleString"]
                    )
            is_truncated = any(path.endswith("...") for path in input_paths)
            for source in {
                parse_folder_dataset(path)
                for path in input_paths
                if path and not path.endswith("...")
            }:
                yield app_id, execution_id, "input", *source, None, is_truncated
            for target, is_overwrite in outputs.items():
                yield app_id, execution_id, "output", *target, (
                    "OVERWRITE" if is_overwrite else None
                ), is_truncated


def import_spark_history(data: InputTables):
    for app_id, records in load_history_records(data).items():
        jobs_by_run, job_by_stage = defaultdict(list), {}
        for job_id, job in sorted(records["JobStart"].items()):
            execution_id = str(get_nested(job, "Properties", "spark.sql.execution.id"))
            jobs_by_run[
                (
                    ("sql", int(execution_id))
                    if execution_id.isdigit()
                    else ("job", job_id)
                )
            ].append(job_id)
            job_by_stage = (
                dict.fromkeys(
                    set(map(whole, as_list(job.get("Stage IDs")))) - {None}, job_id
                )
                | job_by_stage
            )
        runs = [("sql", run_id) for run_id in records["SQLExecutionStart"]] + [
            run for run in jobs_by_run if run[0] == "job"
        ]
        for run_type, run_id in runs:
            if run_type == "sql":
                start, end = records["SQLExecutionStart"][run_id], records[
                    "SQLExecutionEnd"
                ].get(run_id)
                timestamps = (start.get("time"), get_nested(end, "time"))
                root = start.get("sparkPlanInfo")
                if str(get_nested(root, "nodeName")).startswith("WholeStageCodegen"):
                    root = next(iter(as_list(root.get("children"))), None)
                label = get_nested(root, "nodeName")
            else:
                start, end = records["JobStart"][run_id], records["JobEnd"].get(run_id)
                timestamps = start.get("Submission Time"), get_nested(
                    end, "Completion Time"
                )
                rdds = [
                    rdd
                    for stage in as_list(start.get("Stage Infos"))
                    for rdd in as_list(get_nested(stage, "RDD Info"))
                ]
                rdd_names = {
                    rdd["RDD ID"]: rdd.get("Name")
                    for rdd in rdds
                    if whole(get_nested(rdd, "RDD ID")) is not None
                }
                label = rdd_names.get(max(rdd_names, default=None))
            parts = map(
                as_text,
                (get_nested(records["ApplicationStart"].get(0), "App Name"), label),
            )
            name = ".".join(
                "unknown" if part is None else to_snake_case(part) for part in parts
            )
            results = [
                get_nested(records["JobEnd"].get(job_id), "Job Result", "Result")
                for job_id in jobs_by_run[run_type, run_id]
            ]
            output_metrics = [
                get_nested(task, "Task Metrics", "Output Metrics")
                for task in records["TaskEnd"].values()
                if job_by_stage.get(whole(task.get("Stage ID")))
                in jobs_by_run[run_type, run_id]
                and get_nested(task, "Task End Reason", "Reason") == "Success"
            ]
            counts = (
                [whole(get_nested(metrics, key)) for metrics in output_metrics]
                for key in ("Records Written", "Bytes Written")
            )
            totals = [
                sum(filter(None, values)) if set(values) - {None} else None
                for values in counts
            ]
            end_type = (
                "FAIL"
                if "JobFailed" in results or as_text(get_nested(end, "errorMessage"))
                else "COMPLETE"
            )
            for event_type, epoch_ms, event_metrics in zip(
                ("START", end_type), map(whole, timestamps), ([None] * 2, totals)
            ):
                if epoch_ms is not None:
                    event_time = datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)
                    yield app_id, run_type, run_id, event_type, event_time, name, *event_metrics


def compute_hop_distances(successors: dict, starts) -> dict:
    """Return the minimum number of hops (at least one) from any of `starts` to each reachable node."""
    distances, frontier = {}, set(starts)
    for hops in itertools.count(1):
        frontier = {
            successor for node in frontier for successor in successors.get(node, ())
        } - distances.keys()
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, hops)


def dataset_lineage_by_uri(data: InputTables):
    adjacency = {"downstream": defaultdict(set), "upstream": defaultdict(set)}
    for edge in data.rows("dataset_edges"):
        source, target = (
            canonical(edge[f"{side}_namespace"], edge[f"{side}_name"])
            for side in ("source", "target")
        )
        adjacency["downstream"][source].add(target)
        adjacency["upstream"][target].add(source)
    aliases = data.rows("canonical_datasets")
    for uri in WATCHED_URIS:
        datasets = {
            (alias["canonical_namespace"], alias["canonical_name"])
            for alias in aliases
            if alias["uri"] == uri
        }
        yield from [(uri, "self", *dataset, 0) for dataset in datasets] or [
            (uri, "unknown", "", "", None)
        ]
        for direction, successors in adjacency.items():
            yield from (
                (uri, direction, *dataset, hops)
                for dataset, hops in compute_hop_distances(successors, datasets).items()
            )


def job_rerun_order(data: InputTables):
    dataset_jobs = {"input": defaultdict(set), "output": defaultdict(set)}
    for edge in data.rows("job_dataset_edges"):
        dataset = canonical(edge["dataset_namespace"], edge["dataset_name"])
        dataset_jobs[edge["role"]][dataset].add(
            (edge["job_namespace"], edge["job_name"])
        )
    dependencies = {
        (row["job_namespace"], row["job_name"]): set()
        for row in data.rows("event_time_order")
    }
    for dataset, readers in dataset_jobs["input"].items():
        for reader in readers:
            dependencies[reader] |= dataset_jobs["output"][dataset] - {reader}
    upstream = {job: compute_hop_distances(dependencies, [job]) for job in dependencies}
    components = {
        job: frozenset(
            {job} | {other for other in upstream[job] if job in upstream[other]}
        )
        for job in dependencies
    }

    @cache
    def get_level(component: frozenset) -> int:
        return max(
            (
                1 + get_level(components[dep])
                for job in component
                for dep in dependencies[job] - component
            ),
            default=0,
        )

    return [
        (
            *job,
            len(dependencies[job]),
            *min(component),
            len(component),
            get_level(component),
        )
        for job, component in components.items()
    ]
