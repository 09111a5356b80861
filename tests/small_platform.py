"""Minimal test data for every raw source, including edge cases. All credentials are fake."""

import json

from tests.builders import (
    Tables,
    at,
    dataset,
    event,
    facets,
    make_inbox_rows,
    payload,
    make_uuid,
)

SECRET = "madeupsecret"
POSTGRES = "postgres://db:5432"
REGISTERED_RUN = make_uuid(101)


def task(instance_id: int, operator_class: str | None, **columns) -> dict:
    return {
        "instance_id": instance_id,
        "dag_id": "nightly",
        "task_id": f"task{instance_id}",
        "dag_run_id": "scheduled_1",
        "execution_date": at(0),
        "state": "success",
        "start_date": at(1),
        "end_date": at(2),
        "operator_class": operator_class,
        **columns,
    }


def task_instances() -> list[dict]:
    postgres = {
        "conn_uri": f"postgresql://ann:{SECRET}@DB:5432/shop",
        "query_ids": ["q1"],
    }
    snowflake = {
        "conn_uri": f"snowflake://ann:{SECRET}@acct/x?extra__snowflake__key={SECRET}",
        "database_name": "dw",
    }
    git_info = {
        "repo_url": "git@git.example:team/jobs.git",
        "commit_id": "c0ffee",
        "file_path": "nightly.py",
    }
    return [
        task(
            1,
            "PostgresOperator",
            sql_text="insert into totals select * from sales, unknown",
            **postgres,
            **git_info,
        ),
        task(
            2,
            "SnowflakeOperator",
            sql_text="select * from other.public.sales, Sales",
            state=None,
            **snowflake,
        ),
        task(
            3,
            "PostgresOperator",
            sql_text="with x (select 1) select 1",
            start_date=None,
            **postgres,
        ),
        task(
            4,
            "BigQueryOperator",
            sql_text="select 1",
            query_ids=["scheduled", "ad hoc"],
        ),
        task(5, "BigQueryOperator", query_ids=[]),
        task(
            6,
            "BashOperator",
            source_code="cp s3://in/a gs://out/b/c",
            repo_url=f"ftp://ann:{SECRET}@git.example/x",
        ),
        task(7, None, state="running", end_date=None),
    ]


def db_columns() -> list[tuple]:
    return [
        (POSTGRES, "shop", "public", "totals", "total", 10, "numeric"),
        (POSTGRES, "shop", "public", "totals", "total", 10, "numeric"),
        (POSTGRES, "shop", "public", "totals", "week", 2, None),
        (POSTGRES, "shop", "public", "sales", "amount", 1, "numeric"),
        ("snowflake://acct", "DW", "PUBLIC", "SALES", "AMOUNT", 1, "NUMBER"),
        ("bigquery", "p", "d", "out", "k", 1, "INT64"),
    ]


def warehouse_jobs() -> list[tuple]:
    source, target = (
        {"projectId": "p", "datasetId": "d", "tableId": name} for name in ("in", "out")
    )
    statistics = {
        "totalBytesBilled": "100",
        "referencedTables": [source, source, {"tableId": "partial"}, None],
        "queryPlan": [
            {"recordsWritten": "9"},
            {"recordsWritten": "0", "shuffleOutputBytes": "8"},
        ],
    }
    completed_job = {
        "status": {"state": "DONE"},
        "configuration": {"query": {"query": "select 1", "destinationTable": target}},
        "statistics": {"creationTime": "1709510400000", "query": statistics},
    }
    return [
        ("scheduled", at(1), '{"status": {"state": "RUNNING"}}'),
        ("scheduled", at(2), json.dumps(completed_job)),
        ("scheduled", at(2), json.dumps(completed_job)),
        ("ad hoc", at(2), json.dumps(completed_job)),
        ("running", at(2), "{}"),
        ("cut", at(1), json.dumps(completed_job)),
        ("cut", at(2), json.dumps(completed_job)[:-9]),
    ]


def build_documents(manifest_version: int = 4) -> dict[str, str]:
    def make_node(name: str, **fields) -> dict:
        return {"database": "dw", "schema": "public", "name": name, **fields}

    def serialize_artifact(schema_version: int, **fields) -> str:
        metadata = {
            "dbt_schema_version": f"https://schemas.example/v{schema_version}.json",
            "dbt_version": "1.0.4",
        }
        return json.dumps(
            {"metadata": metadata | {"generated_at": "2024-03-04T00:09:00Z"}, **fields}
        )

    not_null_test = {
        "test_metadata": {"name": "not_null", "kwargs": {"column_name": "k"}}
    }
    nodes = {
        "model.shop.daily": make_node(
            "daily", compiled_sql="select 1", columns={"k": {"description": "key"}}
        ),
        "model.shop.broken": make_node("broken"),
        "model.shop.odd": make_node("odd"),
        "test.shop.on_model": make_node("on_model", **not_null_test),
        "test.shop.on_source": make_node("on_source", **not_null_test),
        "test.shop.bare": make_node("bare"),
    }
    parents = dict.fromkeys(nodes, ["model.shop.daily"])
    parents |= dict.fromkeys(
        ("model.shop.daily", "test.shop.on_source"),
        ["source.shop.sales", "snapshot.shop.x"],
    )
    timing = [
        {
            "name": "execute",
            "started_at": "2024-03-04T00:03:00Z",
            "completed_at": "2024-03-04T00:04:00Z",
        }
    ]
    statuses = zip(
        [*nodes, "model.shop.gone"],
        ["success", "error", "partial", "warn", "pass", "pass", "success"],
    )
    results = [
        {"unique_id": unique_id, "status": status, "timing": timing}
        for unique_id, status in statuses
    ]
    catalog_entry = {
        "columns": {
            "k": {"type": "NUMBER", "index": 2},
            "z": {"type": "TEXT", "index": 1},
        },
        "stats": {
            "num_rows": {"value": 0},
            "row_count": {"value": 12.9},
            "bytes": {"value": 2**62 + 1},
        },
    }
    sources = {"source.shop.sales": make_node("sales")}
    return {
        "manifest_json": serialize_artifact(
            manifest_version, nodes=nodes, sources=sources, parent_map=parents
        ),
        "run_results_json": serialize_artifact(
            4, args={"which": "build"}, elapsed_time=60, results=[None, *results]
        ),
        "catalog_json": serialize_artifact(
            1, nodes={"model.shop.daily": catalog_entry}
        ),
    }


def build_artifacts() -> list[dict]:
    common = {
        "project_name": "shop",
        "started_at": at(0),
        "finished_at": at(9),
        "profile": {"type": "snowflake", "account": "acct"},
    }
    return [
        common
        | build_documents(5)
        | {
            "invocation_id": "newer",
            "parent_id": f"default/nightly.task6/{make_uuid(6)}",
        },
        common
        | build_documents(1)
        | {"invocation_id": "too old", "parent_id": "only/two"},
    ]


def validation_results() -> list[dict]:
    def make_result(metric: str, success: bool | None, **result) -> dict:
        config = {
            "expectation_type": f"expect_{metric}_to_be_between",
            "kwargs": {"column": "k"},
        }
        return {"success": success, "expectation_config": config, "result": result}

    results = [
        make_result("table_row_count", True, observed_value=10),
        make_result("column_sum", False, observed_value=60.5, element_count=9),
        make_result("column_min", True, observed_value=1),
        make_result("column_min", None),
        make_result(
            "column_quantile_values",
            True,
            observed_value={"quantiles": [0.5, 1.0], "values": [3, "n/a"]},
        ),
    ]
    common = {
        "validated_at": at(5),
        "suite_name": "suite",
        "batch_id": "b1",
        "results_json": json.dumps(results),
    }
    sql_source = {
        "source_url": f"postgresql://ann:{SECRET}@DB:5432/shop",
        "custom_sql": "select * from x.s.a, b",
    }
    return [
        common | sql_source | {"validation_id": 1},
        common | sql_source | {"validation_id": 1},
        common
        | {
            "validation_id": 2,
            "source_url": "bigquery://p/d",
            "table_name": "out",
            "results_json": "[{",
        },
        common
        | {
            "validation_id": 3,
            "file_path": f"s3://ann:{SECRET}@bucket/x.csv",
            "results_json": "[]",
        },
        common | {"validation_id": 4},
    ]


def command_log() -> list[dict]:
    def make_node(
        execution_id: int,
        node_pos: int,
        parent_pos: int | None,
        node_class: str,
        **columns,
    ) -> dict:
        position = {
            "execution_id": execution_id,
            "node_pos": node_pos,
            "parent_pos": parent_pos,
        }
        return position | {"node_class": node_class, **columns}

    def make_relation(node_pos: int, provider: str, options: dict) -> dict:
        return make_node(
            1,
            node_pos,
            0,
            "LogicalRelation",
            provider=provider,
            node_options=list(options.items()),
        )

    run_info = {"app_name": "Nightly Load", "started_at": at(0), "ended_at": at(1)}
    table = {
        "provider": "delta",
        "table_name": "new",
        "node_options": [("warehouse", "s3://lake/tables/")],
    }
    metadata = {"table_version": "7", "schema_fields": [{"name": "k", "type": "long"}]}
    return [
        make_node(
            1,
            0,
            None,
            "SaveIntoDataSourceCommand",
            save_mode="Overwrite",
            **table,
            **metadata,
            **run_info,
        ),
        make_relation(
            1, "jdbc", {"url": f"jdbc:postgresql://db/shop?user=ann&password={SECRET}"}
        ),
        make_relation(
            2,
            "sqldw",
            {
                "url": f"jdbc:sqlserver://h;password={SECRET};database=d",
                "dbtable": '"s"."t"',
            },
        ),
        make_relation(
            3,
            "kafka",
            {
                "kafka.bootstrap.servers": "SSL://a:1,b:2",
                "topic": "t",
                "assign": '{"t":[0],"u":[]}',
            },
        ),
        make_relation(4, "bigquery", {"table": "p.d.out"}),
        make_relation(5, "bigquery", {}),
        make_node(
            2, 0, None, "AlterTableRenameCommand", old_name="old", **table, **run_info
        )
        | {"job_result": "JobFailed", "error_message": "no space"},
        make_node(3, 0, None, "MapPartitionsRDD", rdd_name="Words", started_at=at(0)),
        make_node(3, 1, 0, "ShuffledRDD2", rdd_name="Words"),
        make_node(
            3,
            2,
            1,
            "HadoopRDD",
            rdd_name="/in",
            provider="files",
            paths=["/in/a", None, "/in/b", ""],
        ),
        make_node(3, 3, 0, "ParallelCollectionRDD"),
        make_node(
            4, 1, 0, "LogicalRelation", provider="directory", paths=["lost/root/"]
        ),
    ]


def stage_metrics() -> list[tuple]:
    return [
        (1, 1, 1, 1, at(1), 80, 8),
        (1, 1, 1, 1, at(1), 80, 8),
        (2, 1, 2, 5, at(1), None, 2),
    ]


def run_events() -> list[dict]:
    """Return the events emitted by the scheduler for the first task."""
    parent_facets = facets(parentRun={"run": {"runId": "scheduled_1"}})
    emitted_metadata = {
        "job_facets": facets(sql={"query": "as sent"}),
        "inputs": [dataset("as sent")],
    }
    return [
        event(REGISTERED_RUN, "START", 0, "nightly.task1", run_facets=parent_facets),
        event(REGISTERED_RUN, "COMPLETE", 2.1, "nightly.task1", **emitted_metadata),
        event(REGISTERED_RUN, "COMPLETE", 2.1, "nightly.task1", **emitted_metadata),
    ]


def event_inbox() -> list[tuple]:
    return make_inbox_rows(payload(), payload(), None)


def write_source_tables(tables: Tables) -> Tables:
    """Write each source's rows to a table of the same name."""
    for build_rows in (
        task_instances,
        db_columns,
        warehouse_jobs,
        build_artifacts,
        validation_results,
        command_log,
        stage_metrics,
        run_events,
        event_inbox,
    ):
        tables.add(build_rows.__name__, build_rows())
    tables.add(
        "scheduler_log",
        [(1, make_uuid(50), "flow", None, "RUN_START", 1709510400.0, None, None)],
    )
    return tables
