"""Data quality metrics for the columns of any table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from lineloom.functions.columns import finite, alias_columns, quoted, make_struct
from lineloom.operators.events import SKETCH_BITS
from lineloom.operators.ordered import BLOCK_COLUMN, assign_range_blocks
from lineloom.operators.quality_reports import quantile_metric_name
from lineloom.session import stage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A quantile sketch of this size has a rank error of about 0.1 percent.
QUANTILE_SKETCH_SIZE = 2048

# Maps data quality facet metric names to profile column names.
_PROFILE_METRICS = {
    "nullCount": "null_count",
    "count": "value_count",
    "distinctCount": "distinct_count",
    "sum": "sum_value",
    "min": "min_value",
    "max": "max_value",
}


def finite_number(field: StructField) -> Column:
    """Return a column's finite values as doubles, or all nulls if it is not numeric."""
    if not isinstance(field.dataType, NumericType):
        return F.lit(None).cast("double")
    return finite(quoted(field.name).cast("double"))


def _encode_value_columns(field: StructField) -> dict[str, Column]:
    """Encode a value of any type as three columns that together identify it uniquely."""
    value = quoted(field.name)
    data_type = field.dataType
    double_value, long_value, string_value = (
        F.lit(None).cast(sql_type) for sql_type in ("double", "bigint", "string")
    )
    if isinstance(data_type, NumericType):
        double_value = value.cast("double")
    if isinstance(data_type, IntegralType):
        long_value = value.cast("bigint")
    elif isinstance(data_type, TimestampType):
        long_value = F.unix_micros(value)
    elif isinstance(data_type, MapType):
        string_value = F.to_json(
            F.sort_array(
                F.transform(F.map_entries(value), lambda entry: F.to_json(entry))
            )
        )
    elif isinstance(data_type, (ArrayType, StructType, VariantType)):
        string_value = F.to_json(
            value, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
    elif not isinstance(data_type, (FloatType, DoubleType)):
        string_value = value.cast("string")
    return {"number": double_value, "whole": long_value, "text": string_value}


def _compute_value_counts(rows: DataFrame) -> DataFrame:
    """Count the `rows` per value of each `column`. `tie` is a tiebreaker for values that are not `finite` numbers."""
    encoded_values = [
        make_struct(column=F.lit(index), **_encode_value_columns(field))
        for index, field in enumerate(rows.schema)
    ]
    is_null = F.isnull("number") & F.isnull("whole") & F.isnull("text")
    return (
        rows.select(F.inline(F.array(*encoded_values)))
        .groupBy("column", "number", "whole", "text")
        .agg(F.count("*").alias("rows"))
        .select(
            "column",
            "rows",
            *alias_columns(
                is_null=is_null, finite=finite("number"), tie=F.hash("whole", "text")
            ),
        )
    )


def exact_profile(
    rows: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute one row of exact metrics per column in a single scan.

    All metrics are derived from per-column value counts, so partial aggregation collapses frequent
    values before the shuffle. `repeated_count` is the number of distinct values that occur more
    than once. Sum, min, max and quantiles include only finite numbers.
    """
    value_counts = _compute_value_counts(rows)
    if quantiles:
        # Pre-sorting on one numeric column uses a cheap radix sort and reduces the work for the ranking window.
        value_counts = stage(
            assign_range_blocks(
                value_counts, ["column"], ["finite", "tie"]
            ).sortWithinPartitions("finite")
        )

    is_null = F.col("is_null")
    occurrences = F.col("rows")
    count_metrics = {
        "row_count": F.sum(occurrences),
        "null_count": F.sum(F.when(is_null, occurrences)),
        "value_count": F.sum(F.when(~is_null, occurrences)),
        "distinct_count": F.count_if(~is_null),
        "repeated_count": F.count_if(~is_null & (occurrences > 1)),
    }
    numeric_metrics = {
        "sum_value": F.sum(F.col("finite") * occurrences),
        "min_value": F.min("finite"),
        "max_value": F.max("finite"),
    }
    column_names = F.posexplode(F.array(*map(F.lit, rows.columns))).alias(
        "column", "column_name"
    )
    summary = value_counts.groupBy("column").agg(
        *alias_columns(**count_metrics, **numeric_metrics)
    )
    profile = (
        rows.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(summary, "column", "left")
    )
    if quantiles:
        profile = profile.join(
            _compute_exact_quantiles(value_counts, quantiles), "column", "left"
        )
    return profile.fillna(0, list(count_metrics)).select(
        "column_name", *count_metrics, *numeric_metrics, *quantiles
    )


def _compute_exact_quantiles(
    value_counts: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute interpolated quantiles per column from value counts staged in ordered blocks.

    Per-block row counts identify the blocks containing the target ranks, and only those are ranked.
    """
    finite_values = value_counts.dropna(subset="finite")
    column_window = Window.partitionBy("column")
    blocks = (
        finite_values.groupBy("column", BLOCK_COLUMN)
        .agg(F.sum("rows").alias("size"))
        .withColumns(
            {
                "offset": F.sum("size").over(column_window.orderBy(BLOCK_COLUMN))
                - F.col("size"),
                "total": F.sum("size").over(column_window),
            }
        )
    )
    positions = {
        name: (F.col("total") - 1) * fraction for name, fraction in quantiles.items()
    }
    target_ranks = F.array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    contains_target_rank = F.exists(
        target_ranks,
        lambda rank: (rank - F.col("offset")).between(0, F.col("size") - 1),
    )
    block_window = Window.partitionBy("column", BLOCK_COLUMN).orderBy("finite")
    cumulative_count = F.sum("rows").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # At most two blocks per column and quantile are broadcast.
    ranked = finite_values.join(
        F.broadcast(blocks.filter(contains_target_rank)), ["column", BLOCK_COLUMN]
    ).withColumn("through", F.col("offset") + cumulative_count)

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.min(F.when(F.col("through") > round_fn(position), F.col("finite")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy("column").agg(
        *[interpolate(position).alias(name) for name, position in positions.items()]
    )


def approximate_profile(
    rows: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact row and null counts, approximate distinct counts and approximate quantiles per column.

    Each task emits only small sketches, so no input rows are shuffled.
    """
    # Sketch aggregates run without code generation, so their inputs are computed beforehand.
    sketch_inputs = {}
    for index, field in enumerate(rows.schema):
        sketch_inputs[f"digest_{index}"] = F.when(
            quoted(field.name).isNotNull(),
            F.xxhash64(*_encode_value_columns(field).values()),
        )
        sketch_inputs[f"number_{index}"] = finite_number(field)

    def build_sketches(index: int, field: StructField) -> Column:
        quantile_sketch = F.lit(None).cast("binary")
        if isinstance(field.dataType, NumericType):
            quantile_sketch = F.kll_sketch_agg_double(
                f"number_{index}", QUANTILE_SKETCH_SIZE
            )
        return make_struct(
            column_name=F.lit(field.name),
            row_count=F.count("*"),
            null_count=F.count("*") - F.count(f"digest_{index}"),
            values=F.hll_sketch_agg(f"digest_{index}", SKETCH_BITS),
            numbers=quantile_sketch,
        )

    has_numbers = F.kll_sketch_get_n_double("numbers") > 0
    quantile_estimates = {
        name: F.when(
            has_numbers,
            F.kll_sketch_get_quantile_double("numbers", F.lit(float(fraction))),
        )
        for name, fraction in quantiles.items()
    }
    return (
        rows.select(*alias_columns(**sketch_inputs))
        .agg(
            F.array(
                *[
                    build_sketches(index, field)
                    for index, field in enumerate(rows.schema)
                ]
            ).alias("columns")
        )
        .select(F.inline("columns"))
        .withColumns(
            {"distinct_count": F.hll_sketch_estimate("values"), **quantile_estimates}
        )
        .drop("values", "numbers")
    )


def profile_to_metrics(
    profile: DataFrame, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Unpivot an `exact_profile` into (`column_name`, `metric`, `value`) rows, matching the metrics in events."""

    def make_metric(column_name: Column, metric: Column, source_column: str) -> Column:
        return make_struct(
            column_name=column_name,
            metric=metric,
            value=F.col(source_column).cast("double"),
        )

    column_name = F.col("column_name")
    metric_structs = [
        make_metric(F.lit(""), F.lit("rowCount"), "row_count"),
        *[
            make_metric(column_name, F.lit(metric), source_column)
            for metric, source_column in _PROFILE_METRICS.items()
        ],
        *[
            make_metric(column_name, quantile_metric_name(F.lit(fraction)), name)
            for name, fraction in quantiles.items()
        ],
    ]
    return profile.select(F.inline(F.array(*metric_structs)))
