"""Streaming jobs that ingest raw payloads into the event table or forward them unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, union_all
from lineloom.plans.event_log import store_payloads
from lineloom.session import job, resolve_output_folder, run_concurrently
from lineloom.sinks.delivery import FolderSink, Sink
from lineloom.sinks.files import get_batch_folder, read_batches
from lineloom.sources.tables import MAX_FILES_PER_BATCH, SCHEMAS, spread, stream_table
from lineloom.streaming.runner import run_stream


def fan_out(
    payloads: DataFrame,
    sinks: Mapping[str, Sink],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Write a stream of inbox rows to all sinks. A batch is committed only after every write succeeds."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            run_concurrently(
                batch.sparkSession,
                [partial(sink.write, batch, batch_id) for sink in sinks.values()],
            )
        finally:
            batch.unpersist()

    records = payloads.dropna(subset="payload").select(
        "inbox_id", *alias_columns(record_key="source_id"), "payload"
    )
    run_stream(records, write_batch, checkpoint, every)


@job
def stream_fan_out_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    sinks: Mapping[str, Sink] | None = None,
) -> DataFrame:
    """Forward every received payload to each sink (by default, the archive and topic folders).

    Streams `event_inbox`. Payloads are forwarded unchanged and without validation, keyed by the gateway that
    received them. Returns the contents of each sink.
    """
    folder = resolve_output_folder(spark, output_dir)
    sinks = sinks or {
        name: FolderSink(f"{folder}/{name}") for name in ("archive", "topic")
    }
    fan_out(
        stream_table(spark, data_dir, "event_inbox", max_files),
        sinks,
        f"{folder}/checkpoints/fan_out",
        every,
    )
    return union_all(
        sink.read(spark).select(F.lit(name).alias("sink"), "*")
        for name, sink in sinks.items()
    )


def ingest(payloads: DataFrame, folder: str, every: str | None = None) -> None:
    """Validate a stream of inbox rows and route them to `streamed_events` or `streamed_quarantine`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        output_paths = (
            get_batch_folder(f"{folder}/streamed_{name}", batch_id)
            for name in ("events", "quarantine")
        )
        store_payloads(spread(batch, "inbox_id"), *output_paths)

    run_stream(payloads, write_batch, f"{folder}/checkpoints/ingest", every)


@job
def stream_ingest_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming payloads into the event table and count them by received date and outcome.

    Streams `event_inbox` and appends to `streamed_events` and `streamed_quarantine` using the same rules as
    `ingest_event_log`. The outcome is the event type, or 'rejected'.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingest(stream_table(spark, data_dir, "event_inbox", max_files), folder, every)
    events = read_batches(spark, f"{folder}/streamed_events", SCHEMAS["run_events"])
    quarantine = read_batches(
        spark, f"{folder}/streamed_quarantine", SCHEMAS["event_inbox"]
    )
    rejected = quarantine.select("received_at", F.lit("rejected").alias("event_type"))
    return (
        events.unionByName(rejected, allowMissingColumns=True)
        .groupBy(
            *alias_columns(received_date=F.to_date("received_at"), outcome="event_type")
        )
        .agg(
            *alias_columns(
                events=F.count("*"),
                runs=F.count_distinct("run_id"),
                first_event_time=F.min("event_time"),
                last_event_time=F.max("event_time"),
            )
        )
    )
