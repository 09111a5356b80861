"""Tests for data profiling and expectation suites on tables with arbitrary schemas."""

import json
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from lineloom.operators.expectations import Expectation, run_suite, suite_from_config
from lineloom.operators.profiling import approximate_profile, exact_profile
from lineloom.plans import quality
from tests.builders import at, fields_of, make_dataframe
from tests.compare import assert_rows_equal, collect_sorted_rows

SCHEMA = "`big.id` bigint, amount double, price decimal(5,2), label string, seen timestamp, tags array<int>, unused int"
ROWS = [
    (2**60, 1.0, Decimal("1.50"), "a", at(0), [1], None),
    (2**60 + 1, 4.0, None, "A", at(0.001), [1], None),
    (None, float("nan"), None, "a", at(0), [], None),
    (2**60, float("nan"), Decimal("1.50"), "", None, None, None),
    (2**60, float("-inf"), None, None, None, [None], None),
]
# (column name, row count, null count, distinct count)
EXPECTED_COUNTS = [
    ("big.id", 5, 1, 2),
    ("amount", 5, 0, 4),
    ("price", 5, 3, 1),
    ("label", 5, 1, 3),
    ("seen", 5, 2, 2),
    ("tags", 5, 1, 3),
    ("unused", 5, 5, 0),
]


@pytest.mark.parametrize(
    ("profile", "median"), [(exact_profile, 2.5), (approximate_profile, 1.0)]
)
def test_profile_handles_edge_case_columns(spark, profile, median):
    profile_df = profile(make_dataframe(spark, SCHEMA, ROWS))
    medians = [2.0**60, median, 1.5, None, None, None, None]
    expected = [(*counts, value) for counts, value in zip(EXPECTED_COUNTS, medians)]
    assert_rows_equal(
        collect_sorted_rows(
            profile_df,
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "q50",
        ),
        expected,
    )


@pytest.mark.parametrize("profile", [exact_profile, approximate_profile])
def test_profile_handles_empty_table(spark, profile):
    profile_df = profile(make_dataframe(spark, "k int", []))
    assert collect_sorted_rows(
        profile_df, "column_name", "row_count", "null_count", "distinct_count", "q50"
    ) == [("k", 0, 0, 0, None)]


def test_exact_quantiles_match_numpy_across_blocks_with_skew(spark, hot_keys):
    rng = random.Random(4)
    values = [rng.uniform(-50, 50) for _ in range(400)] + [7.0] * 200
    probabilities = {f"at_{step}": step / 37 for step in range(0, 38, 3)} | {"top": 1}
    profile_df = exact_profile(
        make_dataframe(spark, "k double", [(value,) for value in values]), probabilities
    )
    assert_rows_equal(
        collect_sorted_rows(profile_df, *probabilities),
        [np.quantile(values, list(probabilities.values())).tolist()],
    )


def test_suite_from_config_continues_after_failed_or_invalid_expectations(spark):
    def make_expectation(expectation_type: str, **kwargs) -> dict:
        return {"expectation_type": expectation_type, "kwargs": kwargs}

    ranges = {"quantiles": [0, 0.5], "value_ranges": [[None, 1], [3, None]]}
    suite = suite_from_config(
        [
            make_expectation("expect_table_row_count_to_equal", value=5),
            make_expectation("not_null", column="missing"),
            make_expectation("expect_something_new", column="label"),
            make_expectation("unique", column="big.id"),
            make_expectation(
                "expect_column_distinct_values_to_be_in_set",
                column="label",
                value_set=["a", ""],
            ),
            make_expectation(
                "expect_column_unique_value_count_to_be_between",
                column="amount",
                max_value=2,
            ),
            make_expectation(
                "expect_column_quantile_values_to_be_between",
                column="amount",
                quantile_ranges=ranges,
            ),
            make_expectation(
                "expect_column_mean_to_be_between", column="unused", min_value=0
            ),
        ]
    )
    outcomes_df = run_suite(make_dataframe(spark, SCHEMA, ROWS), suite)
    assert collect_sorted_rows(
        outcomes_df, "expectation_id", "observed", "success", "problem"
    ) == [
        (1, 5.0, True, None),
        (2, None, False, "unknown column missing"),
        (3, None, False, "unknown figure expect_something_new"),
        (4, 1.0, False, None),
        (5, 1.0, False, None),
        (6, 2.0, True, None),
        (7, 1.0, True, None),
        (8, 2.5, False, None),
        (9, None, False, None),
    ]


def test_suite_outcomes_and_profiles_are_stored_as_input_facets(tables):
    tables.add("sizes", [(1,), (3,), (None,)], "k int")
    suite = [Expectation("row_count", at_least=1), Expectation("null_count", "k", 0, 0)]
    tables.run(quality.quality_suite_run, table="sizes", suite=suite)
    outcome = tables.stored("suite_outcomes").first()
    assert (outcome.namespace, outcome.name) == (
        "file",
        f"{tables.data_dir}/sizes.parquet",
    )
    facets = fields_of(outcome.input_facets)
    assert facets["dataQualityMetrics"] == {
        "rowCount": 3,
        "columnMetrics": {"k": {"nullCount": 1}},
    }
    assert [
        assertion["success"]
        for assertion in facets["dataQualityAssertions"]["assertions"]
    ] == [True, False]

    tables.run(quality.profile_table, table="sizes")
    metrics = json.loads(
        tables.stored("profile").first().input_facets["dataQualityMetrics"]
    )
    quantiles = {"0.25": 1.5, "0.5": 2, "0.75": 2.5}
    expected = {
        "nullCount": 1,
        "distinctCount": 2,
        "sum": 4,
        "count": 2,
        "min": 1,
        "max": 3,
        "quantiles": quantiles,
    }
    assert metrics["columnMetrics"] == {"k": expected}
    assert (
        metrics["bytes"]
        == next(Path(tables.data_dir, "sizes.parquet").iterdir()).stat().st_size
    )


def test_describe_tables_includes_all_data_files(tables):
    tables.add("odd", ROWS, SCHEMA)
    tables.add("odd", [], SCHEMA)
    table_dir = Path(tables.data_dir, "odd.parquet")
    size_bytes = sum(path.stat().st_size for path in table_dir.iterdir())
    (table_dir / "_SUCCESS").write_text("not data")
    dtypes = ["long", "double", "decimal", "string", "timestamp", "array", "integer"]
    metadata_df = tables.run(quality.describe_tables, tables=["odd"])
    assert_rows_equal(
        metadata_df,
        [
            ("odd", i + 1, EXPECTED_COUNTS[i][0], dtype, 5, size_bytes)
            for i, dtype in enumerate(dtypes)
        ],
    )
