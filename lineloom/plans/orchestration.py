"""Jobs that process orchestrator event logs and scheduler task instances."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.functions.documents import json_root
from lineloom.functions.uris import clean_connection_uri
from lineloom.operators.events import JOB, explode_dataset_entries
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.files import insert_new_rows, replace_table, overwrite_tables
from lineloom.sources import extractors, query_history, scheduler, tasks, warehouse
from lineloom.sources.custom_extractors import Extractor, from_folder_function
from lineloom.sources.extractors import ExtractorRegistry
from lineloom.sources.tables import read_table, spread

# Default custom extractors for `task_extractor_coverage`.
CUSTOM_EXTRACTORS = {
    "FolderCopyOperator": extractors.locations_in_code,
    "PythonOperator": extractors.locations_in_code,
}


@job
def scheduler_log_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    after: int | None = None,
) -> DataFrame:
    """Write run and step events from an orchestrator log, optionally only for storage ids greater than `after`.

    Reads `scheduler_log`, and appends to `scheduler_events` and `bad_records`. Each step attempt is a separate
    child run of the orchestrator's run. When `after` is set, earlier records of the same runs are still
    read, so that a step that started before that id keeps its run id.
    """
    output_root = resolve_output_folder(spark, output_dir)
    log_df = read_table(spark, data_dir, "scheduler_log")
    records_df = scheduler.get_valid_records(log_df)
    incremental_filter = F.lit(True)
    if after is not None:
        incremental_filter = F.col("storage_id") > after
        records_df = stage(
            skew_aware_lookup_join(
                records_df,
                records_df.filter(incremental_filter).select("run_id").distinct(),
                ["run_id"],
                "semi",
            )
        )
    events_df = scheduler.as_events(
        scheduler.with_attempts(records_df).filter(incremental_filter)
    )
    insert_new_rows(
        scheduler.bad_records(log_df.filter(incremental_filter)),
        f"{output_root}/bad_records",
        ["storage_id"],
    )
    stored_df = insert_new_rows(
        events_df, f"{output_root}/scheduler_events", ["storage_id"]
    )
    return stored_df.filter(incremental_filter).select(
        "storage_id",
        "event_type",
        "event_time",
        *JOB,
        "run_id",
        "parent_run_id",
        "opened_by",
    )


@job
def task_start_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = tasks.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Register every task instance with a START event, and store its run id for the end event.

    Reads `task_instances`, and writes `task_starts` and `task_run_ids`. Returns one row per instance. Run ids
    are derived from the instance, so reruns are idempotent. A task passes its `lineage_id` to the jobs it
    launches, which reference it as their parent.
    """
    output_root = resolve_output_folder(spark, output_dir)
    start_events_df = tasks.build_start_events(
        read_table(spark, data_dir, "task_instances"), namespace
    )
    stored_df = insert_new_rows(
        start_events_df, f"{output_root}/task_starts", ["instance_id"]
    )
    run_ids_df = stored_df.select(
        "job_name", "parent_run_id", *alias_columns(registered_run_id="run_id")
    )
    replace_table(run_ids_df, f"{output_root}/task_run_ids")
    return stored_df.select(
        "instance_id",
        *JOB,
        "run_id",
        "lineage_id",
        "parent_run_id",
        *alias_columns(parent_job_name="job_name"),
        "nominal_start",
        "nominal_end",
        "external_trigger",
    )


@job
def task_instance_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = tasks.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write an end event for every finished task, and backfill its START event if missing.

    Reads `task_instances` and `run_events`, and appends to `task_events`. An end event reuses the run id of the
    task's START event. Successful and skipped tasks are treated as complete, and all other states as failed.
    """
    registered_runs_df = tasks.get_registered_runs(
        read_table(spark, data_dir, "run_events")
    )
    events_df = tasks.build_end_events(
        read_table(spark, data_dir, "task_instances"), registered_runs_df, namespace
    )
    output_path = f"{resolve_output_folder(spark, output_dir)}/task_events"
    return insert_new_rows(
        events_df, output_path, ["instance_id", "event_type"]
    ).select(
        "instance_id",
        "event_type",
        "event_time",
        "job_name",
        "parent_run_id",
        "registered_run_id",
        "run_id",
        "nominal_start",
        "nominal_end",
    )


@job
def task_sql_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the catalogued input and output tables of SQL tasks, and write the task metadata.

    Reads `task_instances` and `db_columns`, and writes `sql_task_metadata` and `unreadable_task_sql`. Returns
    one row per instance, role and table. Tables missing from the catalogue, such as temporary tables, are
    excluded. Connection credentials are never written.
    """
    parsed_df = stage(
        extractors.parse_sql_tasks(
            spread(read_table(spark, data_dir, "task_instances"), "instance_id")
        )
    )
    lineage_df = stage(
        extractors.extract_sql_lineage(
            parsed_df, read_table(spark, data_dir, "db_columns")
        )
    )
    overwrite_tables(
        resolve_output_folder(spark, output_dir),
        sql_task_metadata=extractors.extract_sql_metadata(parsed_df, lineage_df),
        unreadable_task_sql=query_history.unreadable(parsed_df, "instance_id"),
    )
    return lineage_df.drop("source_uri", "fields")


@job
def task_warehouse_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each warehouse task to its warehouse job, and write the task metadata.

    Reads `task_instances`, `warehouse_jobs` and `db_columns`, and writes `warehouse_task_metadata`. Returns one
    row per instance, attributing cost and output size to the task. `outcome` explains any missing metrics.
    """
    instances_df = read_table(spark, data_dir, "task_instances")
    job_snapshots_df = read_table(spark, data_dir, "warehouse_jobs")
    jobs_df = stage(
        warehouse.get_latest_jobs(job_snapshots_df, *warehouse.LINEAGE_COLUMNS)
    )
    metadata_df = extractors.extract_warehouse_metadata(
        instances_df, jobs_df, read_table(spark, data_dir, "db_columns")
    )
    replace_table(
        metadata_df,
        f"{resolve_output_folder(spark, output_dir)}/warehouse_task_metadata",
    )
    return extractors.join_warehouse_jobs(instances_df, jobs_df).select(
        "instance_id",
        "job_name",
        "job_id",
        "outcome",
        "billed_bytes",
        "row_count",
        "input_count",
        "output_name",
    )


@job
def task_source_facets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    withhold_code: bool = False,
) -> DataFrame:
    """Link each task to its source file and code, and report repositories that have no web URL.

    Reads `task_instances` and writes `unusable_repositories`. Returns one row per instance. Set `withhold_code`
    if the code of shell and Python tasks may contain secrets.
    """
    instances_df = read_table(spark, data_dir, "task_instances")
    replace_table(
        tasks.unusable_repositories(instances_df),
        f"{resolve_output_folder(spark, output_dir)}/unusable_repositories",
    )
    return tasks.extract_source_links(instances_df, withhold_code)


@job
def task_extractor_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    custom: Mapping[str, Extractor] = CUSTOM_EXTRACTORS,
) -> DataFrame:
    """Report lineage coverage by operator, and write the tasks without lineage and the custom extractor results.

    Reads `task_instances`, and writes `tasks_without_lineage` and `custom_task_metadata`. Returns one row per
    operator class. An extractor in `custom` overrides the built-in one for its class.
    """
    instances_df = read_table(spark, data_dir, "task_instances")
    registry = ExtractorRegistry(custom)
    overwrite_tables(
        resolve_output_folder(spark, output_dir),
        tasks_without_lineage=registry.without_lineage(instances_df),
        custom_task_metadata=registry.custom_metadata(instances_df),
    )
    return registry.coverage(instances_df)


@job
def custom_extractor_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract lineage for a user-defined folder copy operator through the custom extractor API.

    Reads `task_instances` and `task_folders`, and writes `folder_task_metadata` and `failed_extractions`. Returns
    one row per instance, role and folder. If the extractor fails or finds nothing, the instance produces one row
    reporting its operator as an unknown source; other instances are unaffected.
    """

    def get_source_and_target_folders(task: dict) -> tuple[list, list]:
        sources = task["source_folders"] or []
        targets = [task["target_folder"]]
        if any("{{" in folder for folder in sources + targets if folder):
            raise ValueError("a folder holds a template that was never filled in")
        return sources, targets

    def extract_folder_lineage(instances_df: DataFrame) -> DataFrame:
        task_folders_df = instances_df.join(
            read_table(spark, data_dir, "task_folders"), "instance_id"
        )
        return from_folder_function(
            get_source_and_target_folders, "source_folders", "target_folder"
        )(task_folders_df)

    instances_df = read_table(spark, data_dir, "task_instances")
    metadata_df = ExtractorRegistry(
        {"FolderCopyOperator": extract_folder_lineage}
    ).custom_metadata(instances_df)
    output_root = resolve_output_folder(spark, output_dir)
    job_names_df = instances_df.select(
        "instance_id", tasks.job_name().alias("job_name")
    )
    stored_df = replace_table(
        job_names_df.join(metadata_df, "instance_id"),
        f"{output_root}/folder_task_metadata",
    )
    replace_table(
        stored_df.select("instance_id", "job_name", "error").dropna(),
        f"{output_root}/failed_extractions",
    )

    instance_columns = ("instance_id", "job_name", "outcome")
    unknown_items = json_root(F.col("run_facets")["unknownSourceAttribute"])[
        "unknownItems"
    ].read("array<struct<name:string>>")
    unknown_source_columns = alias_columns(
        role=F.lit("unknown"),
        namespace=F.lit(""),
        name=F.lit(""),
        unknown_item=F.get(unknown_items, 0)["name"],
    )
    return (
        explode_dataset_entries(stored_df)
        .select(*instance_columns, "role", "namespace", "name")
        .unionByName(
            stored_df.filter(F.col("outcome") != "extracted").select(
                *instance_columns, *unknown_source_columns
            ),
            allowMissingColumns=True,
        )
        .withColumnsRenamed({"namespace": "dataset_namespace", "name": "dataset_name"})
    )


@job
def sanitize_connection_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip credentials from task connection URIs.

    Reads `task_instances`. Usernames, passwords and secret or empty parameters are removed. An invalid URI
    becomes null, because its secrets cannot be reliably located.
    """
    instances_with_uri_df = read_table(spark, data_dir, "task_instances").dropna(
        subset="conn_uri"
    )
    return instances_with_uri_df.select(
        "instance_id", clean_connection_uri("conn_uri").alias("clean_uri")
    )
