"""Hot key detection and skew-aware joins that avoid overloading a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.session import stage

# Keys with at most this many rows are never treated as hot.
HOT_KEY_ROWS_SETTING = "spark.lineloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the configured row count above which a key may be treated as hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Given per-key `_rows` counts, return the hot keys as `_hot_key` structs, or None if there are none.

    The number of keys is capped at the shuffle partition count, so the result is safe to broadcast, and
    any key excluded by the cap has no more rows than an average partition.
    """
    top_keys = stage(
        key_counts.filter(F.col("_rows") > get_hot_key_threshold(key_counts))
        .orderBy(F.desc("_rows"))
        .limit(get_shuffle_partitions(key_counts))
        .withColumn("_hot_key", F.struct(*keys))
        .drop(*keys)
    )
    return None if top_keys.isEmpty() else top_keys


def transform_with_hot_key_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(subset, is_hot)` separately to regular and hot keys, and union the results.

    `df` is read up to three times, so it should be a scan or a staged table. Rows are counted per key
    unless `key_counts` already provides `_rows`.
    """
    hot_keys_df = hot_keys(
        (
            df.groupBy(*keys).agg(F.count("*").alias("_rows"))
            if key_counts is None
            else key_counts
        ),
        keys,
    )
    if hot_keys_df is None:
        return transform(df, False)
    is_hot = F.struct(*keys) == F.col("_hot_key")
    regular_rows, hot_rows = (
        df.join(F.broadcast(hot_keys_df), is_hot, how) for how in ("anti", "semi")
    )
    return transform(regular_rows, False).unionByName(transform(hot_rows, True))


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the join.
    A table that has just been aggregated by `keys` would skip that shuffle; adding one bit
    of the key hash to the join keys keeps it in the plan.
    """
    hash_bit = F.xxhash64(*keys) < 0
    left, right = (side.withColumn("_key_hash", hash_bit) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def compute_join_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return per-key row counts for each side (`_left_rows`, `_right_rows`) and their inner join (`_rows`)."""
    left_keys, right_keys = (
        side.select(*keys, F.lit(i == 0).alias("_is_left"))
        for i, side in enumerate((left, right))
    )
    return (
        left_keys.unionByName(right_keys)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                _left_rows=F.count_if("_is_left"),
                _right_rows=F.count_if(~F.col("_is_left")),
            )
        )
        .withColumn("_rows", F.col("_left_rows").cast("double") * F.col("_right_rows"))
    )


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys. Each input is read twice.

    AQE considers only a join's input size, which can stay small while the output fans out.
    For each key with a large output, the larger side is therefore salted into buckets and the
    smaller side is replicated to every bucket.
    """
    # An unmatched key produces no output, but its task would still have to read all of its input rows.
    key_counts = compute_join_sizes(left, right, keys).withColumn(
        "_rows", F.greatest("_rows", "_left_rows", "_right_rows")
    )
    hot_keys_df = hot_keys(key_counts, keys)
    if hot_keys_df is None:
        return left.join(right, list(keys))
    num_partitions = get_shuffle_partitions(left)
    num_buckets = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / get_hot_key_threshold(left)),
        F.lit(num_partitions),
    )
    left_is_larger = F.col("_left_rows") >= F.col("_right_rows")

    def add_salt(side: DataFrame, is_left: bool) -> DataFrame:
        hashed_bucket = F.array(F.pmod(F.xxhash64(*side.columns), num_buckets))
        all_buckets = F.sequence(F.lit(0), num_buckets - 1)
        salt = F.explode(
            F.when(left_is_larger == is_left, hashed_bucket).otherwise(all_buckets)
        )
        with_counts = side.join(
            F.broadcast(hot_keys_df), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return with_counts.select(*side.columns, salt.alias("_salt")).repartition(
            num_partitions, *keys, "_salt"
        )

    return (
        add_salt(left, True)
        .join(add_salt(right, False), [*keys, "_salt"])
        .drop("_salt")
    )
