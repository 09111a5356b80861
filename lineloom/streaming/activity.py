"""Event-time activity aggregations: sliding window counts and per-job sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions.columns import alias_columns
from lineloom.functions.times import seconds_between
from lineloom.operators.events import JOB
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sources.tables import MAX_FILES_PER_BATCH, stream_table
from lineloom.streaming.runner import run_stream

SESSION_KEY = (*JOB, "first_event")
SESSION_SCHEMA = """
    job_namespace string, job_name string, first_event timestamp, last_event timestamp,
    events bigint, fail_events bigint"""


def window_counts(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    late_after_seconds: int = 600,
) -> DataFrame:
    """Count total and late events per sliding window, namespace and event type."""
    event_type = F.coalesce("event_type", F.lit("OTHER")).alias("event_type")
    is_late = seconds_between("event_time", "received_at") > late_after_seconds
    counts = {"events": F.count("*"), "late_events": F.count_if(is_late)}
    return (
        events.groupBy(
            F.window("event_time", window_duration, slide_duration),
            "job_namespace",
            event_type,
        )
        .agg(*alias_columns(**counts))
        .select(
            *alias_columns(window_start="window.start", window_end="window.end"),
            "job_namespace",
            "event_type",
            *counts,
        )
    )


@job
def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of hourly event counts, updating past windows as late events arrive.

    Streams `run_events` into `window_counts`, with one row per window, namespace and event type. Windows
    slide every 15 minutes. An event is late if it arrives more than 10 minutes after its event time.
    """
    folder = resolve_output_folder(spark, output_dir)
    counts = window_counts(stream_table(spark, data_dir, "run_events", max_files))
    key_columns = ["window_start", "job_namespace", "event_type"]
    table = KeyedTable(spark, f"{folder}/window_counts", counts.schema, key_columns)
    run_stream(counts, table.upsert_batch, f"{folder}/checkpoints/window_counts", every)
    return table.read()


def build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each job's events into buckets of `gap_seconds`. Events in a bucket always share a session."""
    time_bucket = F.floor(F.unix_seconds("event_time") / gap_seconds).alias("slot")
    aggregations = alias_columns(
        first_event=F.min("event_time"),
        last_event=F.max("event_time"),
        events=F.count("*"),
        fail_events=F.count_if(F.col("event_type") == "FAIL"),
    )
    return events.groupBy(*JOB, time_bucket).agg(*aggregations).drop("slot")


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each job's full or partial sessions that are within `gap_seconds` of each other.

    A window partition holds at most one partial and one full session per time bucket (see
    `build_partial_sessions`), regardless of the job's event count.
    """
    job_window = Window.partitionBy(*JOB).orderBy("first_event")
    previous_max_end = F.max("last_event").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(previous_max_end, "first_event") > gap_seconds, F.lit(True)
    )
    return (
        sessions.withColumn("opening", F.when(is_new_session, F.col("first_event")))
        .withColumn("first_event", F.max("opening").over(job_window))
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                last_event=F.max("last_event"),
                events=F.sum("events"),
                fail_events=F.sum("fail_events"),
            )
        )
    )


@job
def stream_job_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    gap_seconds: int = 1800,
) -> DataFrame:
    """Maintain a table of sessions per job, extending or merging sessions as late events arrive.

    Streams `run_events` into `job_sessions`. A session is a sequence of a job's events with no gap longer
    than `gap_seconds`. The table includes sessions that are still open.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = stream_table(spark, data_dir, "run_events", max_files).select(
        *JOB, "event_time", "event_type"
    )
    table = KeyedTable(
        spark, f"{folder}/job_sessions", StructType.fromDDL(SESSION_SCHEMA), SESSION_KEY
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = stage(build_partial_sessions(batch, gap_seconds))
        earliest_times = partial_sessions.groupBy(*JOB).agg(
            F.min("first_event").alias("earliest")
        )
        may_merge = seconds_between("last_event", "earliest") <= gap_seconds
        candidates = (
            table.read(before=batch_id)
            .join(earliest_times, list(JOB))
            .filter(may_merge)
            .drop("earliest")
        )
        merged = stage(
            merge_sessions(partial_sessions.unionByName(candidates), gap_seconds)
        )
        table.upsert(
            merged,
            deleted=candidates.join(merged, list(SESSION_KEY), "anti"),
            commit=batch_id,
        )

    run_stream(events, upsert_sessions, f"{folder}/checkpoints/job_sessions", every)
    return table.read()
