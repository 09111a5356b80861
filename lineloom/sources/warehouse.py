"""Parse BigQuery query job documents into job class, cost, inputs and output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import (
    first_matching_label,
    concat_ws_strict,
    alias_columns,
    non_null_array,
    make_struct,
    with_computed_columns,
)
from lineloom.functions.documents import Json, json_root
from lineloom.functions.ids import stable_uuid
from lineloom.functions.times import event_time
from lineloom.operators.ordered import get_latest_per_key
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.sources.catalogue import TABLE_KEY, collect_table_fields

NAMESPACE = "bigquery"

# Statements that finish without a query plan.
DDL_STATEMENTS = ("CREATE_VIEW", "CREATE_TABLE", "ALTER_TABLE")

# Job classes whose documents are final and can therefore be used for lineage.
FINISHED_CLASSES = ("query", "ddl", "cached")

_TABLE = "struct<projectId:string,datasetId:string,tableId:string>"
JOB_SCHEMA = f"""struct<
    status:struct<state:string>,
    configuration:struct<query:struct<query:string,destinationTable:{_TABLE}>>,
    statistics:struct<creationTime:string,query:struct<
        statementType:string,cacheHit:variant,totalBytesBilled:string,
        referencedTables:array<{_TABLE}>,
        queryPlan:array<struct<recordsWritten:string,shuffleOutputBytes:string>>>>>"""

# Column sets to pass to `get_latest_jobs`.
METRIC_COLUMNS = ("billed_bytes", "row_count", "size_bytes")
LINEAGE_COLUMNS = (*METRIC_COLUMNS, "inputs", "output")


def is_finished() -> Column:
    """Check whether a job from `get_latest_jobs` has finished and has a valid document."""
    return F.col("job_class").isin(*FINISHED_CLASSES)


def get_latest_jobs(snapshots: DataFrame, *column_names: str) -> DataFrame:
    """Return each job's latest snapshot: `job_id`, `fetched_at`, `job_class` and the requested columns.

    Available columns are `METRIC_COLUMNS`, `inputs`, `output`, `sql_text` and `created_at`.
    Documents are projected to these columns before the shuffle.
    """
    job = F.col("job")
    query = job["configuration"]["query"]
    statistics = job["statistics"]["query"]
    has_plan = F.size(statistics["queryPlan"]) > 0
    job_class = first_matching_label(
        [
            ("invalid", job.isNull()),
            ("query", has_plan),
            ("ddl", statistics["statementType"].isin(*DDL_STATEMENTS)),
            ("cached", Json(statistics["cacheHit"]).flag),
            ("running", ~job["status"]["state"].eqNullSafe("DONE")),
        ],
        "invalid",
    )
    last_stage = F.try_element_at(statistics["queryPlan"], F.lit(-1))
    row_count = _parse_metric(last_stage["recordsWritten"])
    size_bytes = _parse_metric(last_stage["shuffleOutputBytes"])
    inputs = F.array_compact(
        F.transform(statistics["referencedTables"], _parse_table_reference)
    )
    columns = {
        "billed_bytes": F.when(has_plan, _parse_metric(statistics["totalBytesBilled"])),
        "row_count": F.when(size_bytes.isNotNull(), row_count),
        "size_bytes": F.when(row_count.isNotNull(), size_bytes),
        "inputs": F.map_values(F.map_from_arrays(inputs["dataset_name"], inputs)),
        "output": _parse_table_reference(query["destinationTable"]),
        "sql_text": query["query"],
        "created_at": event_time(job["statistics"]["creationTime"]),
    }
    parsed_jobs = with_computed_columns(
        snapshots, job=json_root("document").read(JOB_SCHEMA)
    ).select(
        "job_id",
        "fetched_at",
        job_class.alias("job_class"),
        *[columns[name].alias(name) for name in column_names or columns],
    )
    return get_latest_per_key(parsed_jobs, ["job_id"], ["fetched_at"])


def _parse_metric(text: Column) -> Column:
    return F.regexp_extract(text, r"\A\d+\z", 0).try_cast("bigint")


def _parse_table_reference(table: Column) -> Column:
    parts = [table[part] for part in ("projectId", "datasetId", "tableId")]
    name = concat_ws_strict(".", *parts)
    return F.when(
        name.isNotNull(),
        make_struct(dataset_name=name, **dict(zip(TABLE_KEY[1:], parts))),
    )


def mentions(jobs: DataFrame) -> DataFrame:
    """Explode finished jobs from `get_latest_jobs` by `role` and table. Only outputs have the job's metrics."""
    roles = F.array(
        make_struct(role=F.lit("input"), tables="inputs"),
        make_struct(role=F.lit("output"), tables=non_null_array(F.col("output"))),
    )
    output_metrics = [
        F.when(F.col("role") == "output", F.col(name)).alias(name)
        for name in ("row_count", "size_bytes")
    ]
    return (
        jobs.filter(is_finished())
        .select("job_id", "row_count", "size_bytes", F.inline(roles))
        .select(
            "job_id",
            "role",
            F.lit(NAMESPACE).alias("dataset_namespace"),
            F.inline("tables"),
            *output_metrics,
        )
    )


def _with_fields(tables: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Add `fields` and `field_count`, which are null for tables missing from the catalogue."""
    table_fields = collect_table_fields(
        db_columns.filter(F.col("data_source") == NAMESPACE)
    ).drop("data_source")
    return skew_aware_lookup_join(tables, table_fields, TABLE_KEY[1:], "left")


def lineage(jobs: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Return the input and output tables of finished jobs, with each table's column count."""
    return _with_fields(mentions(jobs), db_columns).select(
        "job_id",
        "role",
        "dataset_namespace",
        "dataset_name",
        "field_count",
        "row_count",
        "size_bytes",
    )


def build_table_metadata(jobs: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Return one row per referenced table, with its ordered `fields` and total rows and bytes written."""
    dataset_key = ("dataset_namespace", "dataset_name")
    write_totals = {
        "rows_written": F.try_sum("row_count"),
        "bytes_written": F.try_sum("size_bytes"),
    }
    tables = (
        mentions(jobs)
        .groupBy(*dataset_key, *TABLE_KEY[1:])
        .agg(*alias_columns(**write_totals))
    )
    return _with_fields(tables, db_columns).select(
        *dataset_key, "fields", *write_totals
    )


def build_job_datasets(jobs: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Collect the tables referenced by each `job_id` into event `inputs` and `outputs`."""
    entry = facets.dataset_entry(
        "dataset_namespace",
        "dataset_name",
        {
            "dataSource": facets.data_source("dataset_namespace"),
            "schema": facets.schema("fields"),
        },
        {"outputStatistics": facets.output_statistics("row_count", "size_bytes")},
    )
    return (
        _with_fields(mentions(jobs), db_columns)
        .groupBy("job_id")
        .agg(*facets.collect_datasets("role", entry))
    )


def build_job_run_facets() -> dict[str, Column]:
    """Build the run facets that record the BigQuery job's ID and cost."""
    cost = make_struct(
        cached=F.col("job_class") == "cached", billedBytes="billed_bytes"
    )
    return {
        "externalQuery": facets.optional_facet(
            "job_id", externalQueryId="job_id", source=F.lit(NAMESPACE)
        ),
        "bigQuery_job": F.when(is_finished(), cost),
    }


def as_events(jobs: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Build START and COMPLETE events for each finished job, naming the job after its destination table."""
    start = F.when(
        F.isnotnull("created_at"), facets.event_type_and_time("START", "created_at")
    )
    transitions = non_null_array(
        start, facets.event_type_and_time("COMPLETE", "fetched_at")
    )
    run_columns = {
        "run_id": stable_uuid("warehouse-job", "job_id"),
        "job_namespace": F.lit(NAMESPACE),
        "job_name": F.concat_ws(".", F.lit("query"), "output.dataset_name"),
    }
    event_columns = facets.event_columns(
        "warehouse",
        run_facets=facets.facet_map(build_job_run_facets()),
        job_facets=facets.facet_map({"sql": facets.sql("sql_text")}),
        inputs="inputs",
        outputs="outputs",
    )
    return (
        jobs.filter(is_finished())
        .withColumns(run_columns)
        .drop("inputs")
        .join(build_job_datasets(jobs, db_columns), "job_id", "left")
        .select("*", F.inline(transitions))
        .select("job_id", *event_columns)
    )


def aggregate_daily_cost(snapshots: DataFrame) -> DataFrame:
    """Aggregate finished job counts and billed bytes by day and destination table ('' if there is none)."""
    keys = alias_columns(
        day=F.to_date("fetched_at"),
        dataset_name=F.coalesce("output.dataset_name", F.lit("")),
    )
    totals = alias_columns(
        jobs=F.count("*"),
        cached_jobs=F.count_if(F.col("job_class") == "cached"),
        billed_bytes=F.coalesce(F.sum("billed_bytes"), F.lit(0)),
    )
    return (
        get_latest_jobs(snapshots, "output", "billed_bytes")
        .filter(is_finished())
        .groupBy(*keys)
        .agg(*totals)
    )
