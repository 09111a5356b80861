"""CSV and plain text readers and writers that preserve every character on a round trip."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's defaults trim spaces and treat backslashes as escapes; these follow RFC 4180 instead.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV, overwriting existing output. Empty strings are quoted; nulls are not."""
    # Spark quotes a first value that starts with the comment character, so a leading U+FEFF is not read as a BOM.
    df.write.mode("overwrite").options(**_CSV_OPTIONS, comment="\ufeff").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read headerless CSV. With `multi_line` disabled, large files are split and read in parallel."""
    # The reader converts values equal to `nullValue` to null, so use a random sentinel that is not in the data.
    options = {**_CSV_OPTIONS, "multiLine": multi_line, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)


def write_texts(df: DataFrame, column: str, path: str) -> None:
    """Write the non-null values of `column` to text files, overwriting existing output.

    Each value is preceded by an empty line, so a leading U+FEFF is not read as a byte order mark.
    """
    text_df = df.dropna(subset=column).select(F.concat(F.lit("\n"), column))
    text_df.write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of text files into a `line` column. Lines end at LF, CRLF or CR."""
    return spark.read.text(path).toDF("line").filter(F.col("line") != "")
