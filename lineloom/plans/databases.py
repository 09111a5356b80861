"""Jobs that process database metadata: catalogues, query histories, warehouse jobs and validations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions.columns import alias_columns
from lineloom.functions.documents import json_root
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.files import create_empty_dataframe, overwrite_tables
from lineloom.sources import catalogue, query_history, validations, warehouse
from lineloom.sources.tables import SCHEMAS, read_table, spread


@job
def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of each catalogued table as ordered `name:type` pairs.

    Reads `db_columns`. Returns one row per table, deduplicated across crawls. Table names are
    case-sensitive.
    """
    name_type_pairs = F.transform(
        "fields",
        lambda field: F.concat_ws("", field["name"], F.lit(":"), field["type"]),
    )
    tables_df = catalogue.collect_table_fields(
        read_table(spark, data_dir, "db_columns")
    )
    return tables_df.withColumn("fields", F.array_join(name_type_pairs, ","))


@job
def query_log_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the input and output tables of each logged query; unparseable SQL gets the role 'error'.

    Reads `query_log`, and writes `query_tables` and `unreadable_queries`. Returns one row per query, role and
    table. See `functions.sql_text` for which identifiers are treated as tables.
    """
    parsed_df = query_history.with_parsed_tables(
        _read_query_log(spark, data_dir), F.col("default_schema")
    )
    unparseable_sql = F.when(F.isnotnull("tables.error"), F.col("sql_text")).alias(
        "sql_text"
    )
    parsed_df = stage(
        parsed_df.select("query_id", "tables", unparseable_sql).distinct()
    )
    output_tables = overwrite_tables(
        resolve_output_folder(spark, output_dir),
        query_tables=query_history.explode_table_references(parsed_df, "query_id"),
        unreadable_queries=query_history.unreadable(parsed_df, "query_id"),
    )
    errors_df = output_tables["unreadable_queries"].select(
        "query_id", *alias_columns(role=F.lit("error"), table_name=F.lit(""))
    )
    return output_tables["query_tables"].unionByName(errors_df)


@job
def query_table_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build table-level lineage edges from the query history, including ad hoc queries.

    Reads `query_log`. Returns one row per database, source table and target table. This captures lineage for
    queries run outside a scheduler. An edge requires a single statement that populates the target from the source.
    """
    return query_history.build_table_edges(_read_query_log(spark, data_dir))


@job
def script_table_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build table-level lineage edges from load scripts, including merges, updates, overwrites and views.

    Reads `script_log`. Returns one row per database, source table and target table, using the same rules as
    `query_table_flows`. DELETE and TRUNCATE statements produce no edges.
    """
    scripts_df = spread(read_table(spark, data_dir, "script_log")).withColumnRenamed(
        "script_id", "query_id"
    )
    return query_history.build_table_edges(scripts_df).withColumnRenamed(
        "queries", "scripts"
    )


@job
def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads and writes per table in the query history, and rank the tables by reads.

    Reads `query_log`. Returns one row per database and table name as written in the SQL, to identify heavily
    used and write-only tables. Tables with equal read counts share a rank.
    """
    return query_history.summarize_table_usage(_read_query_log(spark, data_dir))


@job
def warehouse_job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class, billed bytes and output size of each warehouse job.

    Reads `warehouse_jobs`. Returns one row per job, from its latest fetch. The class is query, ddl, cached,
    running or invalid. Only jobs that executed a query plan have metrics.
    """
    job_snapshots_df = read_table(spark, data_dir, "warehouse_jobs")
    return warehouse.get_latest_jobs(job_snapshots_df, *warehouse.METRIC_COLUMNS).drop(
        "fetched_at"
    )


@job
def warehouse_job_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lineage of finished warehouse jobs, and record running and invalid jobs separately.

    Reads `warehouse_jobs` and `db_columns`, and writes `warehouse_lineage`, `warehouse_datasets` and
    `unusable_jobs`. Returns one row per job, role and table. The warehouse reports the tables itself, so no
    SQL parsing is needed.
    """
    job_snapshots_df, db_columns = (
        read_table(spark, data_dir, name) for name in ("warehouse_jobs", "db_columns")
    )
    jobs_df = stage(
        warehouse.get_latest_jobs(job_snapshots_df, *warehouse.LINEAGE_COLUMNS)
    )
    output_tables = overwrite_tables(
        resolve_output_folder(spark, output_dir),
        warehouse_lineage=warehouse.lineage(jobs_df, db_columns),
        warehouse_datasets=warehouse.build_table_metadata(jobs_df, db_columns),
        unusable_jobs=jobs_df.filter(~warehouse.is_finished()).select(
            "job_id", *alias_columns(reason="job_class")
        ),
    )
    return output_tables["warehouse_lineage"]


@job
def billed_bytes_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the warehouse's billed bytes by day and output table.

    Reads `warehouse_jobs`. Each finished job is counted once, on the date of its latest fetch. Jobs with no
    output table are grouped under an empty name, so the rows sum to the total billed.
    """
    return warehouse.aggregate_daily_cost(read_table(spark, data_dir, "warehouse_jobs"))


@job
def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table and column metrics observed by each validation's expectations.

    Reads `validation_results`. Returns one row per validation, column and standard metric, whether or not the
    expectation passed. This provides data profiles without rescanning the data.
    """
    return validations.metrics(
        validations.with_parsed_results(
            read_table(spark, data_dir, "validation_results")
        )
    )


@job
def validation_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and observed value of every expectation in each validation.

    Reads `validation_results`. Returns one row per validation and result index, for all expectation
    types, to help diagnose failed suites.
    """
    return validations.extract_assertion_results(
        validations.with_parsed_results(
            read_table(spark, data_dir, "validation_results")
        )
    )


@job
def validation_run_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = validations.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write a run event for each validation, and count its assertions per validated dataset.

    Reads `validation_results`, and writes `validation_events` and `rejected_validations`. Returns one row per
    validation and dataset; a validated query counts towards each of its tables. Credentials are never written.
    """
    empty_catalogue_df = create_empty_dataframe(
        spark, StructType.fromDDL(SCHEMAS["db_columns"])
    )
    parsed_df, _ = _store_validations(
        spark, data_dir, output_dir, namespace, empty_catalogue_df
    )
    return validations.count_assertions_by_dataset(parsed_df)


@job
def validation_dataset_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = validations.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write validation events enriched with schemas from the column catalogue, and list each table's columns.

    Reads `validation_results` and `db_columns`, and writes the same tables as `validation_run_events`. Returns
    one row per validation, database table and column, read back from the events. A table missing from the
    catalogue produces one row with ordinal 0.
    """
    db_columns = read_table(spark, data_dir, "db_columns")
    parsed_df, events_df = _store_validations(
        spark, data_dir, output_dir, namespace, db_columns
    )
    table_events_df = events_df.join(
        parsed_df.filter(F.isnotnull("database")), "validation_id", "semi"
    )
    fields = json_root(F.col("facets")["schema"])["fields"].read(
        "array<struct<name:string,type:string>>"
    )
    inputs_df = table_events_df.select("validation_id", F.inline("inputs"))
    return inputs_df.select("*", F.posexplode_outer(fields).alias("at", "it")).select(
        "validation_id",
        *alias_columns(
            dataset_namespace="namespace",
            dataset_name="name",
            ordinal=F.zeroifnull(F.col("at") + 1),
            field_name="it.name",
            field_type=F.when(
                F.isnotnull("it"), F.coalesce("it.type", F.lit("UNKNOWN"))
            ),
        ),
    )


def _store_validations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    namespace: str,
    db_columns: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Write events and rejected validations; return the parsed validations with datasets, and the stored events."""
    parsed_df = validations.with_parsed_results(
        read_table(spark, data_dir, "validation_results")
    )
    parsed_df = stage(validations.with_datasets(parsed_df))
    output_tables = overwrite_tables(
        resolve_output_folder(spark, output_dir),
        validation_events=validations.as_events(parsed_df, db_columns, namespace),
        rejected_validations=validations.rejected(parsed_df),
    )
    return parsed_df, output_tables["validation_events"]


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "query_log"))
