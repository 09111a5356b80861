"""Test that skew handling preserves results and distributes hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lineloom.operators import ordered, skew
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal, get_executed_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 100 + [f"key {i // 2}" for i in range(60)]
    sort_keys = rng.sample(range(10**12), len(keys))
    values = [rng.choice([None, *range(100)]) for _ in keys]
    return make_dataframe(
        spark, "key string, place bigint, value int", list(zip(keys, sort_keys, values))
    )


@pytest.mark.parametrize("hot", [None, True, False])
def test_previous_row_matches_window_lag(rows, hot_keys, hot):
    expected_col = F.lag(F.struct("value")).over(
        Window.partitionBy("key").orderBy("place")
    )
    assert_rows_equal(
        ordered.with_previous_row(rows, ["key"], ["place"], ["value"], hot),
        collect_sorted_rows(rows.select("*", expected_col)),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_aggregates(rows, hot_keys, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy(F.desc("place"))
    aggregates = {
        "n": ordered.running_sum(F.lit(1)),
        "low": ordered.running_min(value),
        "high": ordered.running_max(value),
    }
    expected_cols = [
        aggregate.over(window)
        for aggregate in (F.count("*"), F.min(value), F.max(value))
    ]
    assert_rows_equal(
        ordered.with_running_aggregates(rows, keys, [F.desc("place")], **aggregates),
        collect_sorted_rows(rows.select("*", *expected_cols)),
    )


def test_splits_hot_key_into_small_range_blocks(rows, hot_keys):
    block_sizes_df = (
        ordered.assign_range_blocks(rows, ["key"], ["place"])
        .filter("key = 'hot'")
        .groupBy(ordered.BLOCK_COLUMN)
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(block_sizes_df)) < 100


def test_broadcasts_only_largest_keys_up_to_shuffle_partition_count(spark, hot_keys):
    key_counts_df = spark.range(100).select("id", F.col("id").alias("_rows"))
    hot_key_counts = collect_sorted_rows(skew.hot_keys(key_counts_df, ["id"]), "_rows")
    assert hot_key_counts == [
        (count,)
        for count in range(100 - skew.get_shuffle_partitions(key_counts_df), 100)
    ]
    assert skew.hot_keys(key_counts_df.filter("id <= 2"), ["id"]) is None


@pytest.mark.parametrize("larger", ["left", "right"])
def test_many_to_many_join_distributes_hot_key_across_tasks(rows, hot_keys, larger):
    join_sides = [
        rows,
        rows.filter("value < 20").select("key", F.col("place").alias("other")),
    ]
    joined_df = skew.fan_out_join(
        *(join_sides if larger == "left" else join_sides[::-1]), ["key"]
    )
    checksum_exprs = [F.count("*"), F.bit_xor(F.xxhash64("place", "other"))]
    assert (
        joined_df.agg(*checksum_exprs).first()
        == rows.join(join_sides[1], "key").agg(*checksum_exprs).first()
    )
    partition_counts = collect_sorted_rows(
        joined_df.groupBy("key", F.spark_partition_id()).count()
    )
    assert sum(key == "hot" for key, *_ in partition_counts) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_against_aggregate_uses_aqe_skew_join(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    join_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(20_000, numPartitions=8).select(
        join_key, F.md5(F.col("id").cast("string")).alias("text")
    )
    joined_df = skew.skew_aware_lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_executed_plan(joined_df)
