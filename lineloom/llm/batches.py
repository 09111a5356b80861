"""Helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate chunk size for processing long texts, which bounds memory use per task.
STRETCH = 1 << 18

_WHITE_SPACE = regex.compile(rb"[\x20\x09-\x0D]")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each Arrow batch through `func`, which returns a dict of output columns."""
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def column_ddl(rows: DataFrame, column: str) -> str:
    """Return a column's name and type as DDL, for declaring a pass-through column in an output schema."""
    return f"{column} {rows.schema[column].dataType.simpleString()}"


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split `text` on ASCII whitespace and yield the words in bounded chunks."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + STRETCH)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end].split()
        start = end


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., n - 1 for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
