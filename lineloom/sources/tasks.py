"""Convert scheduler task instances to start and end events, with one run per instance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets, uris
from lineloom.functions.columns import (
    concat_ws_strict,
    alias_columns,
    null_if_empty,
    non_null_array,
    make_struct,
    translate,
)
from lineloom.functions.documents import json_root
from lineloom.functions.ids import stable_uuid
from lineloom.operators.skew import skew_aware_lookup_join

DEFAULT_NAMESPACE = "default"

# Task states that count as a completed run. Any other terminal state is a failure.
COMPLETED_STATES = ("success", "skipped")

# Operators that run source code, mapped to their language.
CODE_OPERATORS = {"BashOperator": "bash", "PythonOperator": "python"}


def job_name() -> Column:
    """Return the task's job name, `<dag_id>.<task_id>`. Each task is a separate job."""
    return concat_ws_strict(".", "dag_id", "task_id")


def _with_run_identifiers(instances: DataFrame, namespace: str) -> DataFrame:
    return instances.withColumns(
        {
            "job_namespace": F.lit(namespace),
            "job_name": job_name(),
            "run_id": stable_uuid(
                "task", "dag_id", "task_id", "dag_run_id", "instance_id"
            ),
            "parent_run_id": F.col("dag_run_id"),
            "external_trigger": F.coalesce("external_trigger", F.lit(False)),
        }
    )


def _build_start_facets(
    nominal_start: Column | str, nominal_end: Column | str
) -> Column:
    return facets.facet_map(
        {
            "parentRun": facets.parent("parent_run_id", "job_namespace", "job_name"),
            "nominalTime": facets.nominal_time(nominal_start, nominal_end),
            "airflow_version": facets.optional_facet(
                "operator_class", operator="operator_class"
            ),
            "airflow_runArgs": make_struct(externalTrigger="external_trigger"),
        }
    )


def _build_location_facets() -> Column:
    url = uris.source_file_url("repo_url", "commit_id", "file_path")
    location = facets.optional_facet(
        url,
        type=F.lit("git"),
        url=url,
        repoUrl=uris.https_repository("repo_url"),
        path="file_path",
        version="commit_id",
    )
    return facets.facet_map({"sourceCodeLocation": location})


def build_start_events(
    instances: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Build the START event that registers each task instance when its DAG run is created.

    A task passes `lineage_id` to the jobs it launches so they can reference their parent run.
    """
    starts = _with_run_identifiers(instances, namespace).withColumns(
        {"event_type": F.lit("START"), "event_time": F.col("execution_date")}
    )
    event_columns = facets.event_columns(
        "tasks",
        run_facets=_build_start_facets("execution_date", "next_execution_date"),
        job_facets=_build_location_facets(),
    )
    return starts.select(
        "instance_id",
        *event_columns,
        concat_ws_strict("/", "job_namespace", "job_name", "run_id").alias(
            "lineage_id"
        ),
        "parent_run_id",
        *alias_columns(
            nominal_start="execution_date", nominal_end="next_execution_date"
        ),
        "external_trigger",
    )


def get_registered_runs(events: DataFrame) -> DataFrame:
    """Return the run ID of the latest START event for each (`job_name`, `parent_run_id`)."""
    parent_facet = F.col("run_facets")["parentRun"]
    return (
        events.filter((F.col("event_type") == "START") & parent_facet.isNotNull())
        .groupBy(
            "job_name",
            json_root(parent_facet)["run"]["runId"].text.alias("parent_run_id"),
        )
        .agg(F.max_by("run_id", "event_id").alias("registered_run_id"))
    )


def build_end_events(
    instances: DataFrame, registered_runs: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Build an end event for each finished instance, plus a START for those not in `registered_runs`."""
    start_time = F.coalesce("start_date", "end_date")
    end_type = F.when(F.col("state").isin(*COMPLETED_STATES), "COMPLETE").otherwise(
        "FAIL"
    )
    missing_start = F.when(
        F.isnull("registered_run_id"), facets.event_type_and_time("START", start_time)
    )
    transitions = non_null_array(
        missing_start, facets.event_type_and_time(end_type, "end_date")
    )
    is_start = F.col("event_type") == "START"
    event_columns = facets.event_columns(
        "tasks",
        run_facets=F.when(is_start, _build_start_facets(start_time, "end_date")),
        job_facets=F.when(is_start, _build_location_facets()),
    )
    finished_instances = _with_run_identifiers(
        instances.dropna(subset="end_date"), namespace
    )
    return (
        skew_aware_lookup_join(
            finished_instances, registered_runs, ["job_name", "parent_run_id"], "left"
        )
        .withColumn("run_id", F.coalesce("registered_run_id", "run_id"))
        .select("*", F.inline(transitions))
        .select(
            "instance_id",
            *event_columns,
            "parent_run_id",
            "registered_run_id",
            F.when(is_start, F.col("start_date")).alias("nominal_start"),
            F.when(is_start, F.col("end_date")).alias("nominal_end"),
        )
    )


def with_metadata(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Enrich task events with the datasets and facets extracted for their instance."""
    instance_metadata = metadata.select(
        "instance_id", F.struct(*facets.METADATA_COLUMNS).alias("found")
    )
    merged_facets = {
        name: facets.merge_facets(name, f"found.{name}")
        for name in ("run_facets", "job_facets")
    }
    datasets = {
        name: F.coalesce(f"found.{name}", name) for name in ("inputs", "outputs")
    }
    return (
        events.join(instance_metadata, "instance_id", "left")
        .withColumns(merged_facets | datasets)
        .drop("found")
    )


def extract_source_links(instances: DataFrame, redact_code: bool = False) -> DataFrame:
    """Return a commit-pinned URL for each task's source file, and the code of Bash and Python tasks."""
    language = translate("operator_class", CODE_OPERATORS)
    return instances.select(
        "instance_id",
        *alias_columns(
            job_name=job_name(),
            repo_https=uris.https_repository("repo_url"),
            source_url=uris.source_file_url("repo_url", "commit_id", "file_path"),
            language=language,
            source_code=F.when(
                language.isNotNull() & F.lit(not redact_code), F.col("source_code")
            ),
        ),
    )


def unusable_repositories(instances: DataFrame) -> DataFrame:
    """Count instances per repository URL that cannot be converted to HTTPS, with credentials removed."""
    is_unusable = (
        null_if_empty("repo_url").isNotNull()
        & uris.https_repository("repo_url").isNull()
    )
    redacted_url = F.regexp_replace("repo_url", "://[^/]*@", "://").alias("repo_url")
    return (
        instances.filter(is_unusable)
        .groupBy(redacted_url)
        .agg(F.count("*").alias("instances"))
    )
