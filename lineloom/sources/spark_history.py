"""Extract run events and path-level lineage from Spark history server event logs.

The logs store query plans only as display text, which includes the paths that each plan reads and writes.
Spark truncates path lists at `spark.sql.maxMetadataStringLength`, so applications should increase that
setting. Logged configuration and write options may contain secrets and are dropped during parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import (
    distinct,
    concat_ws_strict,
    let,
    alias_columns,
    null_if_empty,
    non_null_array,
    make_struct,
    with_computed_columns,
)
from lineloom.functions.documents import Json, document, nesting_depth, with_parsed_json
from lineloom.functions.ids import snake_case, stable_uuid
from lineloom.functions.naming import location_dataset
from lineloom.functions.times import event_time
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage
from lineloom.sources import commands

APPLICATION_START = "SparkListenerApplicationStart"
EXECUTION_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
EXECUTION_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"

RUN_KEY = ["app_id", "kind", "number"]

_FILE_WRITE_NODE_NAME = "Execute InsertIntoHadoopFsRelationCommand"
_PLAN_NODE_SCHEMA = (
    "struct<nodeName:string,simpleString:string,metadata:struct<Location:string>>"
)
_STAGE_RDDS_SCHEMA = (
    "array<struct<`RDD Info`:array<struct<`RDD ID`:bigint,Name:string>>>>"
)

# Matches the prefix and suffixes around the application ID in a log file name.
_APPLICATION_ID_AFFIX_PATTERN = r"\Aevents_\d+_|(?:\.(?:zstd|inprogress))+\z"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or zstd logs under `path`, one row per line, in the `spark_history` table schema."""
    app_id = F.regexp_replace("_metadata.file_name", _APPLICATION_ID_AFFIX_PATTERN, "")
    columns = alias_columns(
        line_id=F.monotonically_increasing_id(), app_id=app_id, line="value"
    )
    return spark.read.text(path, recursiveFileLookup=True).select(*columns)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse relevant log lines into `event`, `id` and selected `fields`, flagging malformed lines as `unreadable`."""
    line, event = document("parsed"), F.col("event")
    record_id = (
        F.when(event.isin(EXECUTION_START, EXECUTION_END), line["executionId"].whole)
        .when(event.isin(JOB_START, JOB_END), line["Job ID"].whole)
        .when(event == TASK_END, line["Task Info"]["Task ID"].whole)
        .when(event == APPLICATION_START, 0)
    )
    is_relevant = event.isin(
        APPLICATION_START, EXECUTION_START, EXECUTION_END, JOB_START, JOB_END, TASK_END
    )
    parsed = with_computed_columns(
        with_parsed_json(lines, parsed="line"),
        event=line["Event"].text,
        is_object=line.is_object,
    )
    with_id = with_computed_columns(
        parsed.filter(is_relevant | ~F.col("is_object")), id=record_id
    )
    content_columns = alias_columns(
        unreadable=F.isnull("id"), fields=_extract_event_fields(line)
    )
    return with_id.select("line_id", "app_id", "event", "id", *content_columns)


def records(parsed: DataFrame) -> DataFrame:
    """Deduplicate readable lines by application, event and ID, keeping the first, and stage the result."""
    dedup_key = ["app_id", "event", "id"]
    deduplicated = (
        parsed.filter(~F.col("unreadable"))
        .groupBy(*dedup_key)
        .agg(F.min_by("fields", "line_id").alias("fields"))
    )
    return stage(deduplicated.select(*dedup_key, "fields.*"))


def lineage(records: DataFrame) -> DataFrame:
    """Return distinct datasets per SQL execution and role. `inputs_cut` flags executions with truncated inputs."""
    paths = _filter_by_event_type(records, EXECUTION_START).select(
        "app_id",
        *alias_columns(
            execution_id="id", inputs_cut=F.array_contains("folders.is_cut", True)
        ),
        F.inline("folders"),
    )
    complete_paths = with_computed_columns(
        paths.filter(~F.col("is_cut")), dataset=location_dataset("folder")
    )
    keys = ["app_id", "execution_id", "role", "dataset_namespace", "dataset_name"]
    return (
        complete_paths.withColumns(
            {
                "dataset_namespace": F.col("dataset.namespace"),
                "dataset_name": F.col("dataset.name"),
            }
        )
        .groupBy(*keys, "inputs_cut")
        .agg(F.when(F.bool_or("overwrites"), "OVERWRITE").alias("lifecycle"))
        .select(*keys, "lifecycle", "inputs_cut")
    )


def runs(records: DataFrame) -> DataFrame:
    """Return one row per started run: either a SQL execution with its jobs, or a standalone job."""
    is_standalone = F.isnull("execution_id")
    jobs = _filter_by_event_type(records, JOB_START).withColumns(
        {
            "kind": F.when(is_standalone, "job").otherwise("sql"),
            "number": F.coalesce("execution_id", "id"),
        }
    )
    executions = _filter_by_event_type(records, EXECUTION_START).withColumns(
        {"kind": F.lit("sql"), "number": F.col("id")}
    )
    starts = executions.unionByName(jobs.filter(is_standalone)).select(
        *RUN_KEY, "label", F.col("time").alias("started_at")
    )
    is_sql = F.col("event") == EXECUTION_END
    ends = _filter_by_event_type(records, EXECUTION_END, JOB_END).select(
        "app_id",
        *alias_columns(
            kind=F.when(is_sql, "sql").otherwise("job"), number="id", ended_at="time"
        ),
        F.when(is_sql, F.col("error")).alias("error"),
    )
    failures = (
        jobs.select(*RUN_KEY, "id")
        .join(
            _filter_by_event_type(records, JOB_END).filter(
                F.col("outcome") == "JobFailed"
            ),
            ["app_id", "id"],
        )
        .groupBy(*RUN_KEY)
        .agg(F.min(F.struct("id", "error")).alias("failed_job"))
    )
    outcomes = (
        starts.join(ends, RUN_KEY, "left")
        .join(failures, RUN_KEY, "left")
        .join(_aggregate_output_metrics(records, jobs), RUN_KEY, "left")
    )
    applications = _filter_by_event_type(records, APPLICATION_START).select(
        "app_id", F.col("label").alias("app_name")
    )
    name_parts = [
        snake_case(F.coalesce(part, F.lit("unknown"))) for part in ("app_name", "label")
    ]
    return skew_aware_lookup_join(
        outcomes, applications, ["app_id"], "left"
    ).withColumns(
        {
            "run_id": stable_uuid("spark-history", *RUN_KEY),
            "job_name": concat_ws_strict(".", *name_parts),
            "end_type": F.when(
                F.isnull("error") & F.isnull("failed_job"), "COMPLETE"
            ).otherwise("FAIL"),
            "error_message": F.coalesce("error", "failed_job.error"),
        }
    )


def as_events(
    records: DataFrame, namespace: str = commands.DEFAULT_NAMESPACE
) -> DataFrame:
    """Build a START event for each row of `runs` and, if it finished, an end event with any error and output metrics."""
    dataset_facets = {
        "dataSource": facets.data_source("dataset_namespace"),
        "lifecycleStateChange": facets.optional_facet(
            "lifecycle", lifecycleStateChange="lifecycle"
        ),
    }
    datasets = (
        lineage(records)
        .groupBy("app_id", *alias_columns(kind=F.lit("sql"), number="execution_id"))
        .agg(
            *facets.collect_datasets(
                "role",
                facets.dataset_entry(
                    "dataset_namespace", "dataset_name", dataset_facets
                ),
            )
        )
    )
    return commands.start_and_end(
        runs(records).join(datasets, RUN_KEY, "left"),
        RUN_KEY,
        namespace,
        "spark-history",
    )


def _filter_by_event_type(records: DataFrame, *event_types: str) -> DataFrame:
    return records.filter(F.col("event").isin(*event_types))


def _aggregate_output_metrics(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sum the rows and bytes written by successful tasks per run. A shared stage is attributed to the lowest job ID."""
    stage_key = ["app_id", "stage_id"]
    stage_to_run = jobs.select(
        *RUN_KEY, "id", F.explode("stage_ids").alias("stage_id")
    ).groupBy(*stage_key)
    stage_to_run = stage_to_run.agg(
        F.min_by(F.struct("kind", "number"), "id").alias("run")
    ).select(*stage_key, "run.*")
    totals = alias_columns(row_count=F.sum("row_count"), size_bytes=F.sum("size_bytes"))
    stage_metrics = (
        _filter_by_event_type(records, TASK_END)
        .filter(F.col("outcome") == "Success")
        .groupBy(*stage_key)
        .agg(*totals)
    )
    return stage_metrics.join(stage_to_run, stage_key).groupBy(*RUN_KEY).agg(*totals)


def _extract_event_fields(line: Json) -> Column:
    def select_by_event_type(values: dict[str, Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("event") == event_type, value)
                for event_type, value in values.items()
            ]
        )

    timestamp_fields = {
        EXECUTION_START: "time",
        EXECUTION_END: "time",
        JOB_START: "Submission Time",
        JOB_END: "Completion Time",
    }
    epoch_millis = select_by_event_type(
        {
            event_type: line[key].read("variant")
            for event_type, key in timestamp_fields.items()
        }
    )
    plan = line["sparkPlanInfo"]
    output_metrics = line["Task Metrics"]["Output Metrics"]
    job_result = line["Job Result"]
    labels = {
        APPLICATION_START: line["App Name"].text,
        EXECUTION_START: _root_node_name(plan),
        JOB_START: _last_rdd_name(line),
    }
    errors = {
        EXECUTION_END: null_if_empty(line["errorMessage"].text),
        JOB_END: job_result["Exception"]["Message"].text,
    }
    return make_struct(
        time=let(
            epoch_millis,
            lambda millis: let(Json(millis).whole.cast("string"), event_time),
        ),
        label=select_by_event_type(labels),
        folders=select_by_event_type({EXECUTION_START: _extract_plan_folders(plan)}),
        execution_id=line["Properties"]["spark.sql.execution.id"].text.try_cast(
            "bigint"
        ),
        stage_ids=line["Stage IDs"].read("array<bigint>"),
        outcome=select_by_event_type(
            {
                JOB_END: job_result["Result"].text,
                TASK_END: line["Task End Reason"]["Reason"].text,
            }
        ),
        error=select_by_event_type(errors),
        stage_id=line["Stage ID"].whole,
        row_count=output_metrics["Records Written"].whole,
        size_bytes=output_metrics["Bytes Written"].whole,
    )


def _root_node_name(plan: Json) -> Column:
    name = plan["nodeName"].text
    first_child = Json(F.get(plan["children"].items, 0))
    return F.when(
        name.startswith("WholeStageCodegen"), first_child["nodeName"].text
    ).otherwise(name)


def _last_rdd_name(job: Json) -> Column:
    rdds = F.flatten(
        F.array_compact(job["Stage Infos"].read(_STAGE_RDDS_SCHEMA)["RDD Info"])
    )
    return F.array_max(F.filter(rdds, lambda rdd: rdd["RDD ID"].isNotNull()))["Name"]


def _extract_plan_folders(plan: Json) -> Column:
    """Traverse a plan breadth-first and return its distinct (`role`, `folder`, `is_cut`, `overwrites`) structs."""

    def visit_level(acc: Column, _: Column) -> Column:
        children = F.flatten(
            F.array_compact(
                F.transform(acc["level"], lambda node: Json(node)["children"].items)
            )
        )
        current_nodes = F.transform(
            acc["level"], lambda node: Json(node).read(_PLAN_NODE_SCHEMA)
        )
        return make_struct(level=children, seen=F.concat(acc["seen"], current_nodes))

    initial_state = make_struct(
        level=F.array(plan.read("variant")),
        seen=F.array().cast(f"array<{_PLAN_NODE_SCHEMA}>"),
    )
    nodes = F.aggregate(
        F.array_repeat(F.lit(True), F.shiftright(nesting_depth("line"), 1)),
        initial_state,
        visit_level,
    )["seen"]
    return distinct(
        F.filter(
            F.flatten(F.transform(nodes, _extract_node_folders)),
            lambda entry: entry["folder"] != "",
        )
    )


def _extract_node_folders(node: Column) -> Column:
    def to_input_entry(path: Column) -> Column:
        return make_struct(
            role=F.lit("input"),
            folder=path,
            is_cut=path.endswith("..."),
            overwrites=F.lit(False),
        )

    input_paths = F.regexp_extract(node["metadata"]["Location"], r"(?s)\[(.*?)\]?\z", 1)
    write_command = F.when(
        node["nodeName"] == _FILE_WRITE_NODE_NAME, node["simpleString"]
    )
    output_path = F.substring_index(
        F.regexp_extract(write_command, f"(?s){_FILE_WRITE_NODE_NAME} (.*)", 1), ", ", 1
    )
    output_entry = make_struct(
        role=F.lit("output"),
        folder=output_path,
        is_cut=F.lit(False),
        overwrites=write_command.contains(", Overwrite,"),
    )
    return F.flatten(
        non_null_array(
            F.transform(F.split(input_paths, ", "), to_input_entry),
            F.array(output_entry),
        )
    )
