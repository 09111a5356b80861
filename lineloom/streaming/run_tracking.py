"""Streaming run tracking: event deduplication, run state and timeout alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions.columns import alias_columns
from lineloom.functions.facets import END_TYPES_BY_SEVERITY
from lineloom.operators.runs import STATE_COLUMNS, earliest_event_time, run_states
from lineloom.session import job, resolve_output_folder, run_concurrently, stage
from lineloom.sinks.files import get_batch_folder, read_batches, replace_table
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sources.tables import MAX_FILES_PER_BATCH, stream_table
from lineloom.streaming.runner import run_stream

_DEDUP_KEY = ["run_id", "event_type"]
_ALERT_SCHEMA = (
    "run_id string, started_at timestamp, deadline timestamp, ended_at timestamp"
)


def deduplicate_run_events(events: DataFrame, seen_keys: DataFrame) -> DataFrame:
    """Return the first start or end event per (`run_id`, `event_type`), excluding keys in `seen_keys`.

    Partial aggregation reduces duplicates before the only shuffle of full events, and the join reuses its partitioning.
    """
    return (
        events.filter(F.col("event_type").isin("START", *END_TYPES_BY_SEVERITY))
        .groupBy(*_DEDUP_KEY)
        .agg(F.min_by(F.struct(*events.columns), "event_id").alias("first"))
        .join(seen_keys, _DEDUP_KEY, "anti")
        .select("first.*")
    )


@job
def stream_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Write each run's start and end events to a table exactly once, even if producers send duplicates.

    Streams `run_events` and appends full events to `unique_events`. There is one row per run and event type,
    so per-event consumers such as notifications are triggered only once.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = stream_table(spark, data_dir, "run_events", max_files)
    seen_keys = KeyedTable(
        spark, f"{folder}/passed_pairs", events.select(*_DEDUP_KEY).schema, _DEDUP_KEY
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = deduplicate_run_events(batch, seen_keys.read(before=batch_id))
        seen_keys.upsert_batch(
            replace_table(
                new_events, get_batch_folder(f"{folder}/unique_events", batch_id)
            ),
            batch_id,
        )

    run_stream(events, write_batch, f"{folder}/checkpoints/dedupe", every)
    unique_events = read_batches(spark, f"{folder}/unique_events", events.schema)
    return unique_events.select("run_id", "event_type", "event_id", "event_time")


@job
def stream_run_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of run states, upserting only the runs changed by each batch.

    Streams `run_events` into `run_states`. The result matches `run_state` over all events received so far,
    even when they arrive late or out of order.
    """
    folder = resolve_output_folder(spark, output_dir)
    states = run_states(stream_table(spark, data_dir, "run_events", max_files)).select(
        *STATE_COLUMNS, "events"
    )
    table = KeyedTable(spark, f"{folder}/run_states", states.schema, ["run_id"])
    run_stream(states, table.upsert_batch, f"{folder}/checkpoints/run_state", every)
    return table.read()


class TimeoutMonitor:
    """Maintains the `alerts` table as runs change and event time advances.

    `clock` stores the maximum event time seen. Runs whose deadline has not yet passed are stored in
    `pending`, so each batch only evaluates pending runs and the runs it updated.
    """

    def __init__(self, spark: SparkSession, folder: str, limit_seconds: int) -> None:
        alert_schema = StructType.fromDDL(_ALERT_SCHEMA)
        self.limit = F.make_dt_interval(secs=F.lit(limit_seconds))
        self.alerts = KeyedTable(
            spark, f"{folder}/timeout_alerts", alert_schema, ["run_id"]
        )
        self.pending = KeyedTable(
            spark, f"{folder}/pending_runs", alert_schema, ["run_id"]
        )
        self.clock = KeyedTable(
            spark, f"{folder}/event_clock", StructType.fromDDL("now timestamp"), ["now"]
        )

    @staticmethod
    def run_times(events: DataFrame) -> DataFrame:
        """Return the earliest start, earliest end and latest event time for each run."""
        return events.groupBy("run_id").agg(
            *alias_columns(
                started_at=earliest_event_time("START"),
                ended_at=earliest_event_time(*END_TYPES_BY_SEVERITY),
                now=F.max("event_time"),
            )
        )

    def observe(self, updated_runs: DataFrame, batch_id: int) -> None:
        """Update the clock, alerts and pending runs from the `run_times` rows changed by a batch."""
        updated_runs = stage(
            updated_runs.withColumn("deadline", F.col("started_at") + self.limit)
        )
        event_times = updated_runs.select("now").unionByName(
            self.clock.read(before=batch_id)
        )
        self.clock.replace(event_times.agg(F.max("now").alias("now")), batch_id)
        max_event_time = F.timestamp_micros(
            F.lit(self.clock.read().select(F.unix_micros("now")).first()[0]).cast(
                "bigint"
            )
        )

        pending_runs = self.pending.read(before=batch_id).join(
            updated_runs, "run_id", "anti"
        )
        met_deadline = F.coalesce(F.col("ended_at") <= F.col("deadline"), F.lit(False))
        candidates = (
            updated_runs.drop("now").filter(~met_deadline).unionByName(pending_runs)
        )
        retracted_alerts = self.alerts.read(before=batch_id).join(
            updated_runs.filter(met_deadline), "run_id", "semi"
        )
        run_concurrently(
            updated_runs.sparkSession,
            [
                lambda: self.alerts.upsert(
                    candidates.filter(F.col("deadline") < max_event_time),
                    retracted_alerts,
                    batch_id,
                ),
                lambda: self.pending.replace(
                    candidates.filter(F.col("deadline") >= max_event_time), batch_id
                ),
            ],
        )


@job
def stream_run_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    limit_seconds: int = 3600,
) -> DataFrame:
    """Alert on runs that exceed an event-time timeout, retracting the alert if a late event shows they ended in time.

    Streams `run_events` into `timeout_alerts`. Deadlines are checked against the latest event time rather than
    wall-clock time, so a backlog raises no false alerts and a replay produces the same alerts.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = stream_table(spark, data_dir, "run_events", max_files)
    monitor = TimeoutMonitor(spark, folder, limit_seconds)
    run_stream(
        monitor.run_times(events),
        monitor.observe,
        f"{folder}/checkpoints/timeouts",
        every,
    )
    return monitor.alerts.read()
