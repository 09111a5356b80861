"""Helpers for folder-based Parquet tables. Functions that write rows read the table back and return it."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.session import run_concurrently

EVENT_DATE = "event_date"


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern, on any Hadoop-compatible file system."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    statuses = _get_file_system(spark, glob).globStatus(glob)
    return [status.getPath().toString() for status in statuses or ()]


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a `_SUCCESS` marker."""
    return bool(matching_paths(spark, path, "_SUCCESS"))


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which also works for empty tables."""
    return spark.read.schema(schema).parquet(path)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the whole table with `rows`. Compression defaults to the session's codec."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by), compression=compression
    )
    return read_with_schema(rows.sparkSession, path, rows.schema)


def overwrite_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently, each in a subfolder named after the table."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def read_table_or_empty(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read the columns in the DDL schema `layout`, or return an empty DataFrame if nothing has been written."""
    schema = StructType.fromDDL(layout)
    if not matching_paths(spark, path, "[^_.]*"):
        return create_empty_dataframe(spark, schema)
    return read_with_schema(spark, path, schema).select(*schema.names)


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        _get_file_system(spark, hadoop_path).getContentSummary(hadoop_path).getLength()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, as Spark reports it for a scan."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return _get_file_system(spark, hadoop_path).makeQualified(hadoop_path).toString()


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table if it does not exist."""
    create_empty_dataframe(spark, schema).write.mode("ignore").parquet(path)


def insert_into(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append all `rows` to a table."""
    rows.write.mode("append").parquet(path, partitionBy=list(partition_by))
    return read_with_schema(rows.sparkSession, path, rows.schema)


def anti_join_on_key(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other_rows`, using null-safe equality."""
    existing_keys = other_rows.select(F.struct(*key).alias("_taken_key"))
    return rows.join(existing_keys, F.struct(*key) == F.col("_taken_key"), "anti")


def filter_new_rows(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not already in the table. Only the table's key columns are read."""
    if not matching_paths(rows.sparkSession, path, "[^_.]*"):
        return rows
    return anti_join_on_key(
        rows, read_with_schema(rows.sparkSession, path, rows.select(*key).schema), key
    )


def insert_new_rows(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append only rows with new keys, so that a repeated or resumed run adds no duplicates."""
    return insert_into(filter_new_rows(rows, path, key), path)


def get_batch_folder(path: str, batch_id: int) -> str:
    """Return the partition path for a micro-batch; a replayed batch overwrites only its own partition."""
    return f"{path}/batch={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batch partitions of a table (see `get_batch_folder`)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not matching_paths(spark, path, "batch=*"):
        return create_empty_dataframe(spark, schema)
    return read_with_schema(spark, path, schema).select(*schema.names)


def partition_by_event_date(events: DataFrame) -> DataFrame:
    """Add the event date partition column and rebalance by it; skewed dates are split across tasks."""
    return events.withColumn(EVENT_DATE, F.to_date("event_time")).hint(
        "rebalance", EVENT_DATE
    )


def _get_file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
