"""Jobs that maintain a catalog of jobs and datasets from stored events."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators import datasets, name_audit, registry
from lineloom.session import job, resolve_output_folder
from lineloom.sources.tables import read_table

# Default `received_at` boundaries at which the registry jobs start a new batch.
LOAD_BOUNDARIES = ("2024-03-10",)


@job
def job_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
    split_at: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert the job registry in batches from all events, or from those received at or after `since`.

    Reads `run_events` and maintains `job_registry`: one row per job, with its current description, SQL and source
    code. Batches may overlap, be replayed or arrive late, and an interrupted merge leaves the registry unchanged.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/job_registry"
    for batch in _split_into_loads(
        read_table(spark, data_dir, "run_events"), since, split_at
    ):
        job_registry = registry.merge_jobs(batch, path)
    return job_registry


@job
def dataset_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
    split_at: Sequence[str] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert the dataset registry in batches from all events, or from those received at or after `since`.

    Reads `run_events` and maintains `dataset_registry`: one row per dataset, with its current source,
    description, version and storage. Batches may overlap, be replayed or arrive late, and an interrupted merge
    leaves the registry unchanged.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/dataset_registry"
    for batch in _split_into_loads(
        read_table(spark, data_dir, "run_events"), since, split_at
    ):
        dataset_registry = registry.merge_datasets(batch, path)
    return dataset_registry


@job
def dataset_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current columns of every dataset.

    Reads `run_events`. Returns one row per field of the latest schema reported by a reader or writer. If that
    schema cannot be parsed, there is no fallback to an older one, since it may be stale.
    """
    return datasets.current_fields(read_table(spark, data_dir, "run_events"))


@job
def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's column additions, removals and type changes, with their timestamps.

    Reads `run_events`. Each writer-reported schema is compared with the previous one by event time to
    identify changes that may break readers. Column order and descriptions are ignored.
    """
    return datasets.schema_differences(read_table(spark, data_dir, "run_events"))


@job
def dataset_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's lifecycle state: live, truncated, dropped or renamed.

    Reads `run_events`. Returns one row per dataset with a lifecycle change, with the latest change and the run
    that made it. A rename affects two datasets: the new name is live and the old one no longer exists.
    """
    return datasets.current_states(read_table(spark, data_dir, "run_events"))


@job
def resolve_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every former name of a renamed table to its current name.

    Reads `run_events`. Returns one row per former name, so that lineage recorded under it can be linked to the
    current table. Rename chains of any length are resolved in chronological order.
    """
    return datasets.current_names(read_table(spark, data_dir, "run_events"))


@job
def dataset_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset names that violate their system's naming convention, by producer.

    Reads `run_events`. Returns one row per name variant, producer and violation. `canonical_datasets` normalizes
    names downstream where possible; this report identifies the producers to fix upstream.
    """
    return name_audit.find_misnamed_datasets(read_table(spark, data_dir, "run_events"))


@job
def dataset_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's versions in write order, with their writer and readers.

    Reads `run_events`. Returns one row per written version. Versions are opaque (e.g. snapshot IDs), so they are
    ordered by first write time. Use this to find how many runs read a bad version.
    """
    return datasets.version_history(read_table(spark, data_dir, "run_events"))


@job
def stale_version_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset versions each run read, and whether a newer version existed at read time.

    Reads `run_events`. Returns one row per run, dataset and version read. `stale` is null if no earlier write of
    that version is known, since version strings have no inherent order.
    """
    return datasets.version_reads(read_table(spark, data_dir, "run_events"))


@job
def dataset_write_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows and bytes written to each dataset per day.

    Reads `run_events`. Producers repeat their statistics across events, so only the latest report per run and
    dataset is counted.
    """
    return datasets.write_volume(read_table(spark, data_dir, "run_events"))


@job
def dataset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's freshness, failed writes, readers and test results.

    Reads `run_events`. Returns one row per dataset referenced by any run. Age is measured from the last successful
    write to the latest event in the table, so the scorecard is deterministic for a given set of events.
    """
    return datasets.health_scorecard(read_table(spark, data_dir, "run_events"))


def _split_into_loads(
    events: DataFrame, since: str | None, split_at: Sequence[str]
) -> Iterator[DataFrame]:
    """Split events received at or after `since` at the given `received_at` boundaries, yielding at least one batch."""
    received_at = F.col("received_at")
    remaining = (
        events
        if since is None
        else events.filter(received_at >= F.to_timestamp(F.lit(since)))
    )
    for boundary in split_at:
        is_before = received_at < F.to_timestamp(F.lit(boundary))
        yield remaining.filter(is_before)
        remaining = remaining.filter(~is_before)
    yield remaining
