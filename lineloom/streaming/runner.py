"""Run a checkpointed Structured Streaming query with a foreachBatch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lineloom.session import apply_default_settings

# Arbitrarily late events are accepted, so there is no watermark to evict state. RocksDB keeps state
# on disk rather than on the heap, and changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`.

    Runs indefinitely if a trigger `interval` is given, otherwise until all available data is processed.
    A restart can replay the last batch with the same batch id, so `process_batch` must be idempotent.
    """
    apply_default_settings(stream_df.sparkSession, STATE_SETTINGS)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()
