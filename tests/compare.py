"""Helpers for order-insensitive result comparison and for querying Parquet tables with DuckDB."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action on `df`, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in result.columns
    ]
    return in_order(zip(*values))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else in_order(actual)
    )
    expected = in_order(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
