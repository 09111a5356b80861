"""Holdout splitting and stratified sampling of training data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import translate

_DRAW_RANGE = 1 << 62


def is_held_out() -> Column:
    """Return true for the 25% of `doc_id`s held out from training, and false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_per_class(
    df: DataFrame,
    class_counts: Mapping,
    max_per_class: int,
    extract_features: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample up to `max_per_class` distinct texts per class from (`class`, `text`) rows.

    `class_counts` maps each class to its row count. A text's `draw` is its hash, so the sample is
    independent of ids and partitioning. Each class is filtered to about twice `max_per_class` before
    any shuffle. `extract_features` then replaces each `text` with features of bounded size, before
    each class is shuffled to a single task.
    """
    thresholds = {
        label: min(1.0, 2 * max_per_class / max(count, 1)) * _DRAW_RANGE
        for label, count in class_counts.items()
    }
    hashed = df.select(
        "class", "text", F.pmod(F.xxhash64("class", "text"), _DRAW_RANGE).alias("draw")
    )
    candidates = hashed.filter(
        F.col("draw") <= translate("class", thresholds)
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("class").orderBy("draw"))
    return (
        extract_features(candidates)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_per_class)
        .drop("rank")
    )
