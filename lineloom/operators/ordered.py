"""Skew-aware window operations that stay parallel when one key dominates a table.

A standard window sorts each key in a single task, so it is used only for non-skewed keys. Rows
with hot keys are range-partitioned into contiguous blocks. Each block is processed independently,
and only boundary values are exchanged between blocks.

`order_by` must be unique within a key. Leave `hot` unset to detect hot keys automatically, in
which case `rows` is read more than once and should be a scan or a staged table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import ColumnOrName, as_column
from lineloom.operators.skew import transform_with_hot_key_split
from lineloom.session import stage

BLOCK_COLUMN = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate whose results for consecutive blocks can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum. `value` must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carryover, block_sum: F.coalesce(carryover, F.lit(0)) + block_sum,
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation to reduce rows before the shuffle."""
    value_columns = [column for column in rows.columns if column not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return rows.groupBy(*keys).agg(latest_row.alias("_last")).select(*keys, "_last.*")


def latest_non_null(value: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate expression for the latest non-null value."""
    value = as_column(value)
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into balanced blocks and store the partition ID in `BLOCK_COLUMN`.

    Range boundaries are sampled, so stage the result if more than one plan branch uses it.
    """
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    hot: bool | None = None,
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null for its first row."""
    if hot is None:
        return transform_with_hot_key_split(
            rows,
            keys,
            lambda df, hot: with_previous_row(df, keys, order_by, columns, hot),
        )
    lag_expr = F.lag(F.struct(*columns))
    if not hot:
        return rows.withColumn(
            "previous", lag_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    lagged = assign_range_blocks(rows, keys, order_by).withColumns(
        {
            "previous": lag_expr.over(block_window),
            "_has_next": F.lead(F.lit(True)).over(block_window),
        }
    )
    # The first and last rows of a key's blocks share one window partition; interior rows stay partitioned by block.
    is_interior = F.col("previous").isNotNull() & F.col("_has_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col(BLOCK_COLUMN))
    ).orderBy(*order_by)
    result = lagged.withColumn(
        "previous", F.coalesce("previous", lag_expr.over(boundary_window))
    )
    return result.drop(BLOCK_COLUMN, "_has_next")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    hot: bool | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, up to and including the current row.

    If `keys` is empty, the aggregates run over the whole table.
    """
    if hot is None and keys:
        return transform_with_hot_key_split(
            rows,
            keys,
            lambda df, hot: with_running_aggregates(
                df, keys, order_by, hot, **aggregates
            ),
        )

    def build_running_columns(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in aggregates.items()
        }

    if keys and not hot:
        return rows.withColumns(build_running_columns(*keys))

    blocks = stage(assign_range_blocks(rows, keys, order_by))
    join_key = F.struct(*keys, BLOCK_COLUMN)
    blocks_with_carryover = blocks.join(
        F.broadcast(_compute_block_carryover(blocks, keys, aggregates)),
        join_key == F.col("_place"),
        "left",
    )
    block_aggregates = build_running_columns(*keys, BLOCK_COLUMN)
    return blocks_with_carryover.withColumns(
        {
            name: spec.combine(F.col("_before")[name], block_aggregates[name])
            for name, spec in aggregates.items()
        }
    ).drop(BLOCK_COLUMN, "_place", "_before")


def _compute_block_carryover(
    blocks: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding blocks of each key that spans blocks, returning at most one row per block."""
    block_aggregates = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_columns = [
        spec.aggregate(F.col(name)).over(preceding_window).alias(name)
        for name, spec in aggregates.items()
    ]
    return (
        block_aggregates.select(
            F.struct(*keys, BLOCK_COLUMN).alias("_place"),
            F.struct(*carryover_columns).alias("_before"),
            F.count("*").over(preceding_window).alias("_earlier_blocks"),
        )
        .filter(F.col("_earlier_blocks") > 0)
        .drop("_earlier_blocks")
    )
