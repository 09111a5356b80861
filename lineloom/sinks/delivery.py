"""Sinks for forwarding raw payloads from a stream."""

import pkgutil
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.sinks.files import get_batch_folder, read_batches, replace_table

RECORD_SCHEMA = "inbox_id bigint, record_key string, payload string"


class Sink(Protocol):
    """A destination for records that match `RECORD_SCHEMA`."""

    def write(self, records: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After a restart, the last batch is replayed with the same id."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all records delivered so far, without duplicates."""


@dataclass(frozen=True)
class FolderSink:
    """Writes records to Parquet files with exactly-once semantics."""

    path: str

    def write(self, records: DataFrame, batch_id: int) -> None:
        replace_table(records, get_batch_folder(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path, RECORD_SCHEMA)


@dataclass(frozen=True)
class KafkaSink:
    """Publishes records at least once, with their inbox id as a header. Requires Spark's Kafka connector."""

    servers: str
    topic: str

    def write(self, records: DataFrame, batch_id: int) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        self.as_messages(records).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": True,
        }
        return self.as_records(spark.read.format("kafka").options(**options).load())

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert records to the schema that Spark's Kafka sink expects."""
        header = F.struct(
            *alias_columns(
                key=F.lit("inbox_id"),
                value=F.col("inbox_id").cast("string").cast("binary"),
            )
        )
        return records.select(
            *alias_columns(key="record_key", value="payload", headers=F.array(header))
        )

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Convert Kafka messages back to records, deduplicating replayed batches by inbox id."""
        columns = alias_columns(
            inbox_id=F.map_from_entries("headers")["inbox_id"]
            .cast("string")
            .cast("bigint"),
            record_key=F.col("key").cast("string"),
            payload=F.col("value").cast("string"),
        )
        return messages.select(*columns).dropDuplicates(["inbox_id"])


SINK_TYPES = {"folder": FolderSink, "kafka": KafkaSink}


def sinks_from_config(config: Mapping[str, Mapping]) -> dict[str, Sink]:
    """Build sinks from `{name: {"type": ..., option: value}}`.

    The type is a key of `SINK_TYPES`, or a custom `Sink` class given as `package.module:Class`.
    """
    sinks = {}
    for name, sink_config in config.items():
        options = dict(sink_config)
        sink_type = options.pop("type")
        sinks[name] = (SINK_TYPES.get(sink_type) or pkgutil.resolve_name(sink_type))(
            **options
        )
    return sinks
