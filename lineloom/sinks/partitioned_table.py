"""A Parquet table partitioned by one string column, with partition-level overwrites."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.sinks.files import read_with_schema

# Empty strings and nulls share one partition directory; this column distinguishes them.
_IS_EMPTY_COLUMN = "_partition_is_empty"

# The characters that Spark escapes in partition directory names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table whose partitions can be overwritten without touching the other partitions' files."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def read(self) -> DataFrame:
        stored_df = read_with_schema(
            self.spark,
            self.path,
            StructType([*self.schema]).add(_IS_EMPTY_COLUMN, "boolean"),
        )
        value = F.when(F.col(_IS_EMPTY_COLUMN), "").otherwise(F.col(self.column))
        return stored_df.withColumn(self.column, value).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._overwrite(df, "static")

    def overwrite_present(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(df, "dynamic")

    def overwrite_where(self, value: str, df: DataFrame) -> None:
        """Overwrite the partition for a non-empty `value` with the matching rows of `df`, even if none match."""
        if not value:
            raise ValueError("only the partition of a non-empty value can be addressed")
        escaped_value = _ESCAPED_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match.group()):02X}", value
        )
        partition_df = (
            df.filter(F.col(self.column) == value)
            .select(*self.schema.names)
            .drop(self.column)
        )
        partition_df.write.mode("overwrite").parquet(
            f"{self.path}/{self.column}={escaped_value}"
        )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        flagged_df = df.select(
            *self.schema.names, (F.col(self.column) == "").alias(_IS_EMPTY_COLUMN)
        )
        writer = flagged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(self.path, partitionBy=[self.column])
