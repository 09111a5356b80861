"""Jobs that build and traverse the lineage graph of stored events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators import lineage
from lineloom.operators.events import explode_dataset_entries
from lineloom.session import job, resolve_output_folder
from lineloom.sinks.files import replace_table, overwrite_tables
from lineloom.sources.tables import read_table

# Default dataset URIs for `dataset_lineage_by_uri`.
WATCHED_URIS = (
    "s3://shared-lake-example/warehouse/telemetry/readings",
    "bigquery:shared-example.common.dim_calendar",
    "postgres://pg0.db.example:5432/billing0.public.stg_tickets",
    "gs://billing0-lake-example/raw_permits",
    "s3://no-such-bucket/nothing",
)


@job
def job_dataset_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edges between jobs and their input and output datasets.

    Reads `run_events` and writes `job_dataset_edges`. Returns one row per job, role and dataset across the full
    history, including failed runs, with the run count and the edge's first-seen and last-seen times.
    """
    edges_df = lineage.build_job_edges(
        explode_dataset_entries(read_table(spark, data_dir, "run_events"))
    )
    return replace_table(
        edges_df, f"{resolve_output_folder(spark, output_dir)}/job_dataset_edges"
    )


@job
def latest_job_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output datasets of each job's latest run.

    Reads `run_events`. Unlike `job_dataset_edges`, this excludes datasets that a job no longer reads or
    writes. The latest run is chosen by start time, regardless of its outcome.
    """
    return lineage.get_current_job_edges(read_table(spark, data_dir, "run_events"))


@job
def dataset_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direct lineage edges between datasets.

    Reads `run_events`. Every input of a run is linked to every output of that run, even if they appear in
    different events. Returns one row per input-output pair, with its run count.
    """
    return lineage.build_dataset_edges(read_table(spark, data_dir, "run_events"))


@job
def dataset_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of dataset dependencies, with shortest-path distances.

    Reads `run_events`. Returns one row per upstream-downstream pair, with the minimum hop count, so either
    direction can be queried with a single filter. A dataset depends on itself only if it is part of a cycle.
    """
    return lineage.compute_transitive_closure(read_table(spark, data_dir, "run_events"))


@job
def dataset_root_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root sources of every derived dataset.

    Reads `run_events`. A root source has no other dataset upstream of it. Returns one row per derived dataset
    and source, with the minimum hop count and whether the source is a folder of files.
    """
    return lineage.find_root_sources(read_table(spark, data_dir, "run_events"))


@job
def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that may be stale because a job's latest finished run failed.

    Reads `run_events`. Returns one row per failed job and affected dataset: the job's own outputs at 0 hops,
    and everything downstream of them. A job is no longer reported once a later run ends in another state.
    """
    return lineage.compute_failure_impact(read_table(spark, data_dir, "run_events"))


@job
def canonical_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each dataset alias to its canonical name, and write the aliases and canonicalized job edges.

    Reads `run_events`, and writes `dataset_aliases`, `ambiguous_datasets` and `canonical_job_edges`. Returns
    one row per alias. Without this, lineage breaks wherever two producers name the same dataset differently.
    """
    events_df = read_table(spark, data_dir, "run_events")
    aliases_df = lineage.dataset_aliases(events_df)
    output_tables = overwrite_tables(
        resolve_output_folder(spark, output_dir),
        dataset_aliases=aliases_df,
        ambiguous_datasets=aliases_df.filter(F.col("spellings") > 1),
        canonical_job_edges=lineage.build_job_edges(
            lineage.with_canonical_names(explode_dataset_entries(events_df))
        ),
    )
    return output_tables["dataset_aliases"]


@job
def dataset_lineage_by_uri(
    spark: SparkSession, data_dir: str, uris: Sequence[str] = WATCHED_URIS
) -> DataFrame:
    """Look up datasets by URI, and return their full upstream and downstream lineage.

    Reads `run_events`. Expects URIs as returned by `canonical_datasets`. Returns one row per URI, direction and
    dataset, with the minimum hop count; an unmatched URI gets the direction 'unknown'. This is much cheaper
    than `dataset_closure`, since only the requested paths are traversed.
    """
    return lineage.trace_lineage_from_uris(
        read_table(spark, data_dir, "run_events"), uris
    )


@job
def job_rerun_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a full rerun in topologically ordered waves, so that every job runs after its upstream jobs.

    Reads `run_events`. Returns one row per job. Jobs in a strongly connected component share a wave and form one
    group, named after the job that sorts first. A `group_size` above 1 indicates a circular dependency.
    """
    return lineage.compute_rerun_order(read_table(spark, data_dir, "run_events"))
