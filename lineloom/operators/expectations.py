"""Evaluate a suite of data quality expectations against a DataFrame.

Each expectation checks that a metric is within bounds. Regardless of suite size, a column is scanned
at most twice: once for simple aggregates, and once for metrics that need value counts. Values are
sorted only for columns with a quantile expectation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from lineloom.functions.columns import (
    finite,
    alias_columns,
    quoted,
    make_struct,
    translate,
    union_all,
)
from lineloom.operators.profiling import exact_profile, finite_number
from lineloom.operators.quality_reports import quantile_metric_name

# Supported metrics, mapped to the assertion names used in events.
ASSERTIONS = {
    "row_count": "expect_table_row_count_to_be_between",
    "null_count": "expect_column_values_to_not_be_null",
    "distinct_count": "expect_column_unique_value_count_to_be_between",
    "repeated_count": "expect_column_values_to_be_unique",
    "outside_count": "expect_column_distinct_values_to_be_in_set",
    "sum": "expect_column_sum_to_be_between",
    "mean": "expect_column_mean_to_be_between",
    "min": "expect_column_min_to_be_between",
    "max": "expect_column_max_to_be_between",
    "quantile": "expect_column_quantile_values_to_be_between",
}

# Metrics that also appear in the data quality facet, mapped to their facet field names.
METRICS = {
    "row_count": "rowCount",
    "null_count": "nullCount",
    "distinct_count": "distinctCount",
    "sum": "sum",
    "min": "min",
    "max": "max",
}

_NUMERIC_AGGREGATES = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}
_VALUE_COUNT_METRICS = ("distinct_count", "repeated_count", "outside_count", "quantile")
_ZERO_EXPECTED_METRICS = ("null_count", "repeated_count", "outside_count")


@dataclass(frozen=True)
class Expectation:
    """A metric from `ASSERTIONS` with inclusive bounds. A bound of None is ignored.

    'quantile' requires a `fraction`. 'outside_count' counts the distinct values not in `allowed`.
    All metrics except the row and null counts ignore nulls, NaN and infinities.
    """

    figure: str
    column: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    fraction: float | None = None
    allowed: Sequence = ()

    def problem(self, schema: StructType) -> str | None:
        """Return an error message if the expectation cannot be evaluated against `schema`, else None."""
        if self.figure not in ASSERTIONS:
            return f"unknown figure {self.figure}"
        if self.figure != "row_count" and self.column not in schema.names:
            return f"unknown column {self.column}"
        if self.figure == "quantile" and (
            self.fraction is None or not 0 <= self.fraction <= 1
        ):
            return "a quantile needs a fraction between 0 and 1"
        return None


def suite_from_config(configs: Iterable[Mapping]) -> list[Expectation]:
    """Build a suite from `{"expectation_type": ..., "kwargs": {...}}` config entries."""
    metric_by_assertion = {
        assertion: metric for metric, assertion in ASSERTIONS.items()
    }
    metric_by_assertion |= {"not_null": "null_count", "unique": "repeated_count"}
    suite = []
    for config in configs:
        expectation_type = config["expectation_type"]
        options = config.get("kwargs", {})
        metric, column = metric_by_assertion.get(
            expectation_type, expectation_type
        ), options.get("column")
        bounds = options.get("min_value"), options.get("max_value")
        if expectation_type == "expect_table_row_count_to_equal":
            suite.append(
                Expectation("row_count", None, options["value"], options["value"])
            )
        elif expectation_type == "expect_column_median_to_be_between":
            suite.append(Expectation("quantile", column, *bounds, fraction=0.5))
        elif metric == "quantile":
            ranges = options["quantile_ranges"]
            for fraction, bounds in zip(ranges["quantiles"], ranges["value_ranges"]):
                suite.append(Expectation(metric, column, *bounds, fraction=fraction))
        elif metric in _ZERO_EXPECTED_METRICS:
            suite.append(
                Expectation(metric, column, 0, 0, allowed=options.get("value_set", ()))
            )
        else:
            suite.append(Expectation(metric, column, *bounds))
    return suite


def run_suite(rows: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation, numbered from 1, with its `observed` value and `success` flag.

    An expectation that cannot be evaluated fails with an error in `problem`; the others still run.
    """
    if not suite:
        raise ValueError("the suite has no expectations")
    quantile_columns = {
        expectation.column for expectation in suite if expectation.figure == "quantile"
    }
    aggregate_suite = {}
    value_count_suite = {}
    quantile_suite = {}
    for expectation_id, expectation in enumerate(suite, start=1):
        if (
            expectation.problem(rows.schema)
            or expectation.figure not in _VALUE_COUNT_METRICS
        ):
            aggregate_suite[expectation_id] = expectation
        elif expectation.column in quantile_columns:
            quantile_suite[expectation_id] = expectation
        else:
            value_count_suite[expectation_id] = expectation
    passes = [
        (_evaluate_aggregate_expectations, aggregate_suite),
        (_evaluate_value_count_expectations, value_count_suite),
        (_evaluate_value_count_expectations, quantile_suite),
    ]
    return union_all(
        evaluate(rows, subset) for evaluate, subset in passes if subset
    ).select(F.inline("outcomes"))


def outcomes_to_metrics(outcomes: DataFrame) -> DataFrame:
    """Convert `run_suite` outcomes to (`column_name`, `metric`, `value`) rows, keeping only standard metrics."""
    metric = F.coalesce(
        translate("figure", METRICS), quantile_metric_name(F.col("fraction"))
    )
    metric_columns = alias_columns(
        column_name=F.coalesce("column_name", F.lit("")),
        metric=metric,
        value="observed",
    )
    return outcomes.select(*metric_columns).dropna(subset="metric")


def aggregate_assertions() -> Column:
    """Return an aggregate expression that collects `run_suite` outcomes into assertions facet fields."""
    assertion = make_struct(
        assertion="assertion", success="success", column="column_name"
    )
    sorted_assertions = F.sort_array(
        F.collect_list(make_struct(number="expectation_id", assertion=assertion))
    )
    return make_struct(assertions=sorted_assertions["assertion"])


def _evaluate_aggregate_expectations(
    rows: DataFrame, suite: Mapping[int, Expectation]
) -> DataFrame:
    outcomes = [
        _outcome(
            expectation_id,
            expectation,
            _aggregate_metric_expr(expectation, rows.schema),
            expectation.problem(rows.schema),
        )
        for expectation_id, expectation in suite.items()
    ]
    return rows.agg(F.array(*outcomes).alias("outcomes"))


def _evaluate_value_count_expectations(
    rows: DataFrame, suite: Mapping[int, Expectation]
) -> DataFrame:
    value_exprs, fractions, outcomes = {}, {}, []
    for expectation_id, expectation in suite.items():
        # Expectations that count the same values share one profiled column.
        profiled_column = f"of {expectation.column}"
        metric = expectation.figure
        if metric == "outside_count":
            profiled_column = f"outside {expectation_id}"
            metric = "distinct_count"
        elif metric == "quantile":
            metric = f"quantile_{expectation_id}"
            fractions[metric] = expectation.fraction
        value_exprs[profiled_column] = _value_expr(expectation, rows.schema)
        outcomes.append(
            F.when(
                F.col("column_name") == profiled_column,
                _outcome(expectation_id, expectation, F.col(metric)),
            )
        )
    profile = exact_profile(rows.select(*alias_columns(**value_exprs)), fractions)
    return profile.select(F.array_compact(F.array(*outcomes)).alias("outcomes"))


def _aggregate_metric_expr(expectation: Expectation, schema: StructType) -> Column:
    if expectation.problem(schema):
        return F.max(F.lit(None).cast("double"))
    if expectation.figure == "row_count":
        return F.count("*")
    if expectation.figure == "null_count":
        return F.count_if(quoted(expectation.column).isNull())
    return _NUMERIC_AGGREGATES[expectation.figure](
        finite_number(schema[expectation.column])
    )


def _value_expr(expectation: Expectation, schema: StructType) -> Column:
    value = quoted(expectation.column)
    if isinstance(schema[expectation.column].dataType, (FloatType, DoubleType)):
        value = finite(value)
    if expectation.figure == "outside_count":
        return F.when(
            ~value.isin([item for item in expectation.allowed if item is not None]),
            value,
        )
    return value


def _outcome(
    number: int, expectation: Expectation, observed: Column, problem: str | None = None
) -> Column:
    observed = observed.cast("double")
    success = observed.isNotNull()
    if expectation.at_least is not None:
        success &= observed >= expectation.at_least
    if expectation.at_most is not None:
        success &= observed <= expectation.at_most
    return make_struct(
        expectation_id=F.lit(number),
        figure=F.lit(expectation.figure),
        assertion=F.lit(ASSERTIONS.get(expectation.figure, expectation.figure)),
        column_name=F.lit(expectation.column).cast("string"),
        fraction=F.lit(expectation.fraction).cast("double"),
        observed=observed,
        success=success,
        problem=F.lit(problem).cast("string"),
    )
