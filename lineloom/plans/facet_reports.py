"""Jobs that parse and audit the facets of stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, union_all
from lineloom.operators import facet_audit, facet_views
from lineloom.operators.facet_specs import FACET_SCOPES, FacetSpec, find_invalid_fields
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.files import replace_table, overwrite_tables
from lineloom.sources.tables import read_table, spread

# Run context columns, keyed by source facet.
RUN_CONTEXT_COLUMNS = {
    "externalQuery": ("external_query_id", "query_source"),
    "bigQuery_job": ("cached", "billed_bytes"),
    "dbt_version": ("build_version",),
    "airflow_version": ("operator", "scheduler_version"),
    "airflow_runArgs": ("external_trigger",),
    "spark_version": ("engine_version",),
    "environment-properties": ("environment_user",),
    "great_expectations_meta": ("suite_name",),
    "spark.output.stats": ("output_rows", "output_bytes"),
}

# Default facet spec for `custom_facet_view`.
PLATFORM_COST_SPEC = FacetSpec(
    "platform_cost",
    "run",
    {
        "cost_center": find_invalid_fields("costCenter", required=True),
        "cpu_seconds": find_invalid_fields("cpuSeconds", "double"),
        "tags": find_invalid_fields("tags", "array<string>"),
    },
)


@job
def latest_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest JSON of each facet on every run, job, dataset, input and output.

    Reads `run_events`. Returns one row per entity and facet name. A newer value fully replaces the older one,
    and producer-specific facet aliases are normalized to the standard name.
    """
    return facet_views.get_current_facets(_read_repartitioned_events(spark, data_dir))


@job
def typed_facet_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest values of all known facets as typed tables, and count the valid and rejected ones.

    Reads `run_events` and writes `typed_<scope>_facets` for runs, jobs, datasets, inputs and outputs, which
    can be queried without parsing JSON. Returns one row per scope and facet.
    """
    latest_facets_df = stage(latest_facets(spark, data_dir))
    typed_tables = {
        f"typed_{scope}_facets": facet_views.parse_typed_facets(latest_facets_df, scope)
        for scope in FACET_SCOPES
    }
    output_tables = overwrite_tables(
        resolve_output_folder(spark, output_dir), **typed_tables
    )
    return (
        union_all(
            df.select("entity_kind", "facet_name", "rejected_json")
            for df in output_tables.values()
        )
        .groupBy("entity_kind", "facet_name")
        .agg(
            *alias_columns(
                typed=F.count_if(F.isnull("rejected_json")),
                rejected=F.count("rejected_json"),
            )
        )
    )


@job
def facet_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine facets with missing required fields, and list those fields.

    Reads `run_events` and writes `faulty_facets`, including the raw JSON. Returns one row per event, facet and
    missing field. The events themselves are unchanged, since their other facets are still usable.
    """
    invalid_facets_df = facet_audit.faulty_facets(
        _read_repartitioned_events(spark, data_dir)
    ).hint("rebalance")
    stored_df = replace_table(
        invalid_facets_df, f"{resolve_output_folder(spark, output_dir)}/faulty_facets"
    )
    missing_field = F.explode("missing_fields").alias("missing_field")
    return stored_df.select("event_id", "facet_name", missing_field).distinct()


@job
def facet_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema versions in use for each facet and their compatibility with the latest.

    Reads `run_events`. Returns one row per facet and version. Relative to the highest version seen, a different
    model number is 'breaking', a different revision is 'maybe', and a different addition is 'compatible'.
    """
    return facet_audit.audit_schema_versions(read_table(spark, data_dir, "run_events"))


@job
def facet_schema_url_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit facet schema URLs for mutable references and type names that violate the naming convention.

    Reads `run_events`. Returns one row per scope, facet and schema URL. If a URL references a branch rather
    than a pinned version, the meaning of stored events can change retroactively.
    """
    return facet_audit.audit_schema_urls(read_table(spark, data_dir, "run_events"))


@job
def facet_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify facet names as standard, valid custom or malformed, and report their producers.

    Reads `run_events`. Returns one row per scope and name. A custom facet needs a prefix, as in `team_owner`,
    to avoid overwriting another producer's facet of the same name.
    """
    return facet_audit.audit_facet_names(read_table(spark, data_dir, "run_events"))


@job
def run_context_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's tool versions, trigger, query id, cost and environment as typed columns.

    Reads `run_events`. Returns one row per run, from the latest value of each facet in `RUN_CONTEXT_COLUMNS`.
    Columns are null when the run's producer does not report them.
    """
    return facet_views.extract_run_facet_columns(
        read_table(spark, data_dir, "run_events"), RUN_CONTEXT_COLUMNS
    )


@job
def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors reported by runs across all integrations.

    Reads `run_events`. Returns one row per run and error facet type, with the full message and details such
    as the stack trace, so that all failures can be searched in one place.
    """
    return facet_views.get_latest_errors(read_table(spark, data_dir, "run_events"))


@job
def unknown_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operators and plan nodes that integrations could not extract lineage from, with run counts.

    Reads `run_events`. Returns one row per operator or plan node class. Those with the most runs are where a
    new extractor or rule would improve lineage coverage the most.
    """
    return facet_views.rank_unknown_sources(read_table(spark, data_dir, "run_events"))


@job
def logical_plan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nodes of each run's logical plan.

    Reads `run_events`. Returns one row per node of a run's latest plan, with its class, child count and
    all its fields as JSON.
    """
    return facet_views.extract_plan_nodes(read_table(spark, data_dir, "run_events"))


@job
def custom_facet_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FacetSpec = PLATFORM_COST_SPEC,
) -> DataFrame:
    """Flatten a custom facet into a typed table, and quarantine facets missing a required field.

    Reads `run_events` and writes `rejected_facets`. Returns one row per entity, from its latest facet value.
    A field of the wrong type becomes null without affecting the others. String arrays are joined with commas.
    """
    facet_json_df = stage(
        facet_views.get_current_facet_json(
            read_table(spark, data_dir, "run_events"), spec
        )
    )
    view = facet_views.build_typed_view(facet_json_df, spec)
    replace_table(
        view.rejected, f"{resolve_output_folder(spark, output_dir)}/rejected_facets"
    )
    array_columns = [
        name for name, dtype in view.rows.dtypes if dtype == "array<string>"
    ]
    return view.rows.withColumns(
        {name: F.array_join(name, ",") for name in array_columns}
    )


def _read_repartitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "run_events"), "event_id")
