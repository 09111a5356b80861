"""Jobs that process artifacts from a SQL model build tool."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators.events import JOB
from lineloom.session import job, resolve_output_folder, run_concurrently, stage
from lineloom.sinks.files import insert_new_rows, replace_table, overwrite_tables
from lineloom.sources import build_artifacts, build_runs
from lineloom.sources.build_artifacts import NODE_KEY
from lineloom.sources.tables import read_table, spread

log = logging.getLogger(__name__)

_EVENT_KEY = ("run_id", "event_type")


@job
def build_artifact_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each build's artifacts, write accepted ones as plain tables and quarantine the rest.

    Reads `build_artifacts`, and writes `rejected_invocations` and the tables from `build_artifacts.to_tables`.
    Returns one row per invocation. Artifacts with a newer schema version are accepted with a warning. The other
    build jobs use only artifacts that pass this validation.
    """
    invocations = stage(_read_invocations(spark, data_dir))
    overwrite_tables(
        resolve_output_folder(spark, output_dir),
        rejected_invocations=build_runs.rejected_invocations(invocations),
        **build_artifacts.to_tables(build_artifacts.nodes(invocations)),
    )
    if newer_schema_count := invocations.filter(F.col("status") == "newer").count():
        log.warning(
            "%d invocations have artifacts of a newer schema version than is supported",
            newer_schema_count,
        )
    return invocations.select(
        "invocation_id", "status", "accepted", "command", "dataset_namespace"
    )


@job
def build_model_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a start and an end event for every model that a build executed.

    Reads `build_artifacts`, inserts into `model_events`, and writes `rejected_invocations` and `rejected_models`.
    Returns two rows per successful or failed model; skipped models never ran and produce no events.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    invocations = stage(_read_invocations(spark, data_dir))
    nodes = build_artifacts.nodes(invocations)
    stored_events, *_ = run_concurrently(
        spark,
        [
            lambda: insert_new_rows(
                build_runs.model_events(nodes),
                f"{output_folder}/model_events",
                _EVENT_KEY,
            ),
            lambda: replace_table(
                build_runs.rejected_invocations(invocations),
                f"{output_folder}/rejected_invocations",
            ),
            lambda: replace_table(
                build_runs.rejected_models(nodes), f"{output_folder}/rejected_models"
            ),
        ],
    )
    return stored_events.select(
        *NODE_KEY,
        "event_type",
        "event_time",
        "job_name",
        "run_id",
        "dataset_namespace",
        "output_name",
        "input_count",
    )


@job
def build_test_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_sources: bool = False,
) -> DataFrame:
    """Attach test results to the models they test, and write one assertion run per model.

    Reads `build_artifacts`, inserts into `test_events`, and writes `rejected_tests`. Returns one row per test;
    warnings and skips do not count as successes. Source tests are included only if `include_sources` is set.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    nodes = build_artifacts.nodes(stage(_read_invocations(spark, data_dir)))
    assertions = stage(build_runs.assertions(nodes, include_sources))
    run_concurrently(
        spark,
        [
            lambda: insert_new_rows(
                build_runs.build_assertion_events(assertions),
                f"{output_folder}/test_events",
                _EVENT_KEY,
            ),
            lambda: replace_table(
                build_runs.rejected_tests(nodes), f"{output_folder}/rejected_tests"
            ),
        ],
    )
    return assertions.select(
        "invocation_id",
        "test_id",
        "job_name",
        "run_id",
        "dataset_namespace",
        "dataset_name",
        "assertion",
        "column_name",
        "success",
    )


@job
def build_wrapper_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all events for each build and return the events of its wrapper run.

    Reads `build_artifacts`, inserts into `build_events`, and writes `malformed_parents`. The wrapper run links a
    build's models and tests to the scheduled task that launched it. It completes even if some of them failed,
    and has no terminal event if the artifacts were rejected.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    invocations = stage(_read_invocations(spark, data_dir))
    replace_table(
        build_runs.malformed_parents(invocations), f"{output_folder}/malformed_parents"
    )
    insert_new_rows(
        build_runs.build_all_events(invocations),
        f"{output_folder}/build_events",
        _EVENT_KEY,
    )
    return build_runs.wrapper_events(invocations).select(
        "invocation_id",
        "event_type",
        "event_time",
        *JOB,
        "run_id",
        "parent_namespace",
        "parent_job_name",
        "parent_run_id",
    )


@job
def build_model_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream models and sources of each executed model.

    Reads `build_artifacts`. Returns one row per invocation, model and parent, with the dataset names of both. A
    parent need not have been built in the same invocation.
    """
    return build_runs.model_edges(
        build_artifacts.nodes(stage(_read_invocations(spark, data_dir)))
    ).drop("fields")


@job
def build_dataset_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each model and source, with their types and descriptions.

    Reads `build_artifacts`. The catalog holds the actual schema and the manifest holds the documentation, so
    a node in the catalog takes its columns from the catalog and their descriptions from the manifest.
    """
    return build_artifacts.dataset_fields(
        build_artifacts.nodes(_read_invocations(spark, data_dir))
    )


@job
def build_output_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size of each built model from the warehouse's catalog statistics.

    Reads `build_artifacts`. Warehouses name their statistics differently and report zero for unknown values, so
    models without a known row count are omitted. Redshift block counts are converted to bytes.
    """
    return build_runs.get_model_statistics(
        build_artifacts.nodes(_read_invocations(spark, data_dir))
    )


def _read_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artifacts.parse_invocations(
        spread(read_table(spark, data_dir, "build_artifacts"), "invocation_id")
    )
