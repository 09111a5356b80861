"""Schemas of the metadata tables, and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions.columns import quoted
from lineloom.functions.facets import FACETS_TYPE, INPUTS_TYPE, OUTPUTS_TYPE

_EVENT_COLUMNS_DDL = f"""
    received_at timestamp, event_type string, event_time timestamp, run_id string, job_namespace string,
    job_name string, run_facets {FACETS_TYPE}, job_facets {FACETS_TYPE}, inputs {INPUTS_TYPE}, outputs {OUTPUTS_TYPE},
    producer string, schema_url string"""
_QUERY_COLUMNS_DDL = "executed_at timestamp, data_source string, user_name string, default_schema string, sql_text string"

SCHEMAS = {
    "run_events": f"event_id bigint, {_EVENT_COLUMNS_DDL}",
    "live_events": f"live_id bigint, {_EVENT_COLUMNS_DDL}, invocation_id string, unique_id string, execution_id bigint",
    "event_inbox": "inbox_id bigint, received_at timestamp, source_id string, payload string",
    "expected_events": "expected_id bigint, job_name string, event_pos int, document string",
    "scheduler_log": """
        storage_id bigint, run_id string, job_name string, step_key string, event_type string,
        logged_at double, repository_name string, message string""",
    "task_instances": """
        instance_id bigint, dag_id string, task_id string, dag_run_id string,
        execution_date timestamp, next_execution_date timestamp, external_trigger boolean,
        state string, start_date timestamp, end_date timestamp, operator_class string,
        sql_text string, source_code string, conn_uri string, database_name string,
        query_ids array<string>, repo_url string, commit_id string, file_path string""",
    "db_columns": """
        data_source string, table_catalog string, table_schema string, table_name string,
        column_name string, ordinal_position int, udt_name string""",
    "query_log": f"query_id bigint, {_QUERY_COLUMNS_DDL}",
    "script_log": f"script_id bigint, {_QUERY_COLUMNS_DDL}",
    "warehouse_jobs": "job_id string, fetched_at timestamp, document string",
    "build_artifacts": """
        invocation_id string, project_name string, started_at timestamp, finished_at timestamp,
        parent_id string,
        profile struct<type:string,account:string,host:string,port:int,method:string>,
        manifest_json string, run_results_json string, catalog_json string""",
    "validation_results": """
        validation_id bigint, validated_at timestamp, suite_name string, batch_id string,
        job_name string, source_url string, table_schema string, table_name string,
        custom_sql string, file_path string, results_json string""",
    "command_log": """
        execution_id bigint, node_pos int, parent_pos int, node_class string, app_name string,
        started_at timestamp, ended_at timestamp, job_result string, error_message string,
        provider string, paths array<string>, db_name string, table_name string, old_name string,
        save_mode string, table_exists boolean, node_options map<string,string>,
        schema_fields array<struct<name:string,type:string>>, added_columns array<string>,
        table_version string, rdd_name string""",
    "stage_metrics": """
        task_id bigint, execution_id bigint, job_id bigint, stage_id bigint,
        finished_at timestamp, bytes_written bigint, records_written bigint""",
    "task_folders": "instance_id bigint, source_folders array<string>, target_folder string",
    "spark_history": "line_id bigint, app_id string, line string",
}

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
MAX_FILES_PER_BATCH = 10_000


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one. Timestamps without a time zone are treated as UTC."""
    reader = spark.read
    if name in SCHEMAS:
        return reader.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    df = reader.parquet(get_table_path(data_dir, name))
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {column: quoted(column).cast("timestamp") for column in ntz_columns}
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match a table's declared schema, filling missing columns with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    existing_columns = set(df.columns)
    values = [
        F.col(column) if column in existing_columns else F.lit(None)
        for column in schema.names
    ]
    return df.select(
        *[
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        ]
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream all partitions of a metadata table, reading up to `max_files` files per batch (no limit if None)."""
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file source only accepts directories and globs. A glob matches either a single file or a directory.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}")


def spread(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A small file often has a single row group, which is read by one task regardless of splits.
    A table with many files or partitions is returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_parallel = df.rdd.getNumPartitions() > cores or len(df.inputFiles()) >= cores / 2
    return df if is_parallel else df.repartition(cores, *partition_columns)
