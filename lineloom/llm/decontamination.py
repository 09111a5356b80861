"""Detect benchmark contamination in documents using only built-in functions.

A sliding window the size of a benchmark item moves over a document's word shingles. Its SimHash is
looked up in a multi-index of item fingerprints (Norouzi, Punjani and Fleet, 2012), and each candidate
is verified by weighted multiset Jaccard similarity. Shingles have full weight by default, but one
shared by n items has weight 1 / sqrt(n), so boilerplate instructions contribute little.

Only windows that could pass verification are fingerprinted: those with enough weight from shingles
that occur in items of the same size. Other shingles do not affect the fingerprint. As a result, only
positions with an in-vocabulary shingle are shuffled, never the document text.
"""

import operator
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import let, alias_columns
from lineloom.llm.joins import broadcast_if_small, row_key
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage_as_table

BITS = 64
BLOCKS = 6

# Use integer weights so that sums do not depend on row order.
_FULL_WEIGHT = 1000
# Positions are rescaled so that a window of any size spans this range, allowing constant frame bounds.
_WINDOW_RANGE = 1 << 30
# Number of raw hashes that count as one row toward the broadcast limit. This lets out-of-vocabulary
# shingles be filtered out before any shuffle, even if the benchmark tables are too large to broadcast.
_HASHES_PER_ROW = 16
_BLOCK_BOUNDS = list(pairwise(BITS * block // BLOCKS for block in range(BLOCKS + 1)))


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 17,
) -> DataFrame:
    """Return the best window per `doc_id` and `item_id`: `similarity`, Hamming `distance` and zero-based `first_word`.

    `benchmark_df` must have `item_id` and `text` columns. The index finds every fingerprint within
    `max_distance` bits, and ties go to the earliest window. Words are lowercased runs of letters and
    digits. A text with fewer than `shingle_words` words forms a single shingle, so such an item only
    matches a document with exactly the same words. A document shorter than an item is a single window.
    Null texts and texts without words never match, null ids are preserved, and duplicate rows do not
    affect the result. Different texts with the same id are matched separately and distinguished by
    `text_hash`.
    """
    matches_df = _find_matches(
        docs_df, benchmark_df, shingle_words, min_similarity, max_distance
    )
    return matches_df.select(
        "document.doc_id",
        "item_id",
        "similarity",
        "distance",
        "first_word",
        "document.text_hash",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 17,
) -> DataFrame:
    """Drop the documents in which `find_benchmark_matches` finds a benchmark item."""
    matches_df = _find_matches(
        docs_df, benchmark_df, shingle_words, min_similarity, max_distance
    )
    contaminated_df = broadcast_if_small(
        stage_as_table(matches_df.select("document").distinct())
    )
    return docs_df.join(
        contaminated_df, row_key(docs_df) == contaminated_df["document"], "anti"
    )


def _find_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int,
    min_similarity: float,
    max_distance: int,
) -> DataFrame:
    if (
        shingle_words < 1
        or not 0 < min_similarity <= 1
        or not 0 <= max_distance <= BITS
    ):
        raise ValueError(
            "shingle_words must be positive, min_similarity in (0, 1] and max_distance in [0, 64]"
        )
    items_df = stage_as_table(_prepare_benchmark_items(benchmark_df, shingle_words))
    item_count, shingle_count = items_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    vocabulary_df = broadcast_if_small(_build_vocabulary(items_df), shingle_count)
    index_df = broadcast_if_small(
        _build_multi_index(items_df, max_distance),
        item_count * sum(map(len, _bit_flip_masks(max_distance))),
    )
    item_bags_df = broadcast_if_small(
        items_df.select("item", "total", F.col("bag").alias("item_bag")), shingle_count
    )
    hashes_df = broadcast_if_small(
        items_df.select(F.explode("bag.shingle").alias("shingle")),
        shingle_count // _HASHES_PER_ROW,
    )

    matched_shingles_df = (
        _explode_shingles(docs_df, shingle_words)
        .join(hashes_df, "shingle", "semi")
        .join(vocabulary_df, "shingle")
    )
    windows_df = _build_candidate_windows(matched_shingles_df, min_similarity)
    candidates_df = _join_within_radius(windows_df, index_df, max_distance).join(
        item_bags_df, "item"
    )
    # Apply the threshold after aggregating so that the similarity is not also computed inside the join.
    rank_key = F.struct(
        *alias_columns(
            similarity=_weighted_jaccard(),
            earliness=-F.col("position"),
            distance="distance",
        )
    )
    best_matches_df = candidates_df.groupBy("document", "item").agg(
        F.max(rank_key).alias("best")
    )
    item_ids_df = benchmark_df.select(
        "item_id", F.xxhash64(_shingles(shingle_words)).alias("item")
    ).distinct()
    return (
        best_matches_df.filter(F.col("best.similarity") >= min_similarity)
        .join(item_ids_df, "item")
        .select(
            "document",
            "item_id",
            "best.similarity",
            "best.distance",
            *alias_columns(first_word=-F.col("best.earliness")),
        )
    )


def _shingles(shingle_words: int) -> Column:
    """Return the 64-bit hashes of the word shingles in `text`, in order, or null if it has no words."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *[F.get(words, start + offset) for offset in range(shingle_words)]
            ),
        )
        return F.when(F.size(words) > 0, hashes)

    return let(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0),
        hash_shingles,
    )


def _with_fingerprint(df: DataFrame, bag_col: str) -> DataFrame:
    """Return distinct rows with the (`shingle`, `weight`) array `bag_col` replaced by its SimHash; tied bits are 0.

    Unlike higher-order array functions, aggregates support codegen, and this one can reuse the partitioning of `df`.
    """
    key_cols = [column for column in df.columns if column != bag_col]
    majority_bit_sql = "shiftleft(bigint(sum(if(getbit(shingle, {0}) = 1, weight, 0)) * 2 > sum(weight)), {0})"
    fingerprint = F.expr(" | ".join(map(majority_bit_sql.format, range(BITS))))
    return (
        df.select(*key_cols, F.inline(bag_col))
        .groupBy(*key_cols)
        .agg(fingerprint.alias("fingerprint"))
    )


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _prepare_benchmark_items(benchmark_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each distinct `item`'s `size` in shingles, `total` weight, `bag` of distinct shingles and `fingerprint`."""
    shingled_df = benchmark_df.select(
        _shingles(shingle_words).alias("shingles")
    ).distinct()
    keyed_df = shingled_df.select(F.xxhash64("shingles").alias("item"), "shingles")
    counts_df = (
        keyed_df.select("item", F.explode("shingles").alias("shingle"))
        .groupBy("item", "shingle")
        .count()
    )
    weights_df = counts_df.groupBy("shingle").agg(
        F.ceil(_FULL_WEIGHT / F.sqrt(F.count("*"))).alias("each")
    )
    weighted_df = skew_aware_lookup_join(counts_df, weights_df, ["shingle"]).withColumn(
        "weight", F.col("each") * F.col("count")
    )
    bag = F.collect_list(F.struct("shingle", "count", "each", "weight"))
    items_df = weighted_df.groupBy("item").agg(
        *alias_columns(size=F.sum("count"), total=F.sum("weight"), bag=bag)
    )
    return items_df.join(
        _with_fingerprint(items_df.select("item", "bag"), "bag"), "item"
    )


def _build_vocabulary(items_df: DataFrame) -> DataFrame:
    """Return the shingle `weight` and minimum total item weight (`lightest`) per `shingle` and item `size`."""
    item_shingles_df = items_df.select("size", "total", F.inline("bag"))
    return item_shingles_df.groupBy("shingle", "size").agg(
        *alias_columns(weight=F.min("each"), lightest=F.min("total"))
    )


def _explode_shingles(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each `document` into one row per `shingle`, with its `position` and the document `length` in shingles."""
    shingled_df = docs_df.select(
        row_key(docs_df).alias("document"),
        F.explode(F.array(_shingles(shingle_words))).alias("shingles"),
    )
    return shingled_df.withColumn("length", F.size("shingles")).select(
        "document", "length", F.posexplode("shingles").alias("position", "shingle")
    )


def _build_candidate_windows(
    matched_shingles_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Build and fingerprint the sliding windows that could reach `min_similarity`.

    Replacing an out-of-vocabulary shingle with an in-vocabulary one never lowers similarity, so each
    window starts at an in-vocabulary shingle and must include one that the previous window does not.
    """
    rescaled_position = F.expr(f"(CAST(position AS BIGINT) * {_WINDOW_RANGE}) DIV size")
    matched_shingles_df = (
        matched_shingles_df.repartition("document")
        .distinct()
        .withColumn("rescaled", rescaled_position)
    )
    ordered_window = Window.partitionBy("document", "size").orderBy("rescaled")
    sliding_window = ordered_window.rangeBetween(0, _WINDOW_RANGE - 1)
    previous_position = F.lag("position").over(ordered_window)
    window_cols = alias_columns(
        weight=F.sum("weight").over(sliding_window),
        bag=F.collect_list(F.struct("shingle", "weight")).over(sliding_window),
        reaches_further=previous_position.isNull()
        | (F.max("position").over(sliding_window) >= previous_position + F.col("size")),
    )
    candidates_df = (
        matched_shingles_df.select(
            "document",
            "position",
            "size",
            F.least("size", "length").alias("slots"),
            "lightest",
            *window_cols,
        )
        .filter(
            F.col("reaches_further")
            & (F.col("weight") / F.col("lightest") >= min_similarity)
        )
        .select(
            "document",
            "position",
            "size",
            "slots",
            "bag",
            F.col("bag.shingle").alias("window"),
        )
    )
    return _with_fingerprint(candidates_df, "bag").withColumnRenamed(
        "fingerprint", "own"
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        for low, high in _BLOCK_BOUNDS
    ]


def _bit_flip_masks(max_distance: int) -> list[list[int]]:
    """Return each block's XOR masks with at most `max_distance // BLOCKS` bits set.

    By the pigeonhole principle, fingerprints within `max_distance` have at least one block within that radius.
    """
    return [
        [
            reduce(operator.or_, bits, 0)
            for flip_count in range(max_distance // BLOCKS + 1)
            for bits in combinations(
                [1 << bit for bit in range(high - low)], flip_count
            )
        ]
        for low, high in _BLOCK_BOUNDS
    ]


def _build_multi_index(items_df: DataFrame, max_distance: int) -> DataFrame:
    """Index each item by `size`, `block` and every `value` within that block's Hamming radius."""
    flip_masks = F.from_json(
        F.lit(str(_bit_flip_masks(max_distance))), "array<array<long>>"
    )
    blocks = F.posexplode(F.array(*_split_fingerprint(F.col("fingerprint")))).alias(
        "block", "value"
    )
    exploded_df = items_df.select("item", "size", "fingerprint", blocks).withColumn(
        "flip", F.explode(flip_masks[F.col("block")])
    )
    return exploded_df.withColumn(
        "value", F.col("value").bitwiseXOR(F.col("flip"))
    ).drop("flip")


def _join_within_radius(
    windows_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join windows to items within `max_distance` bits, deduplicating pairs by keeping the first matching block."""
    probes_df = windows_df.select(
        "*",
        F.posexplode(F.array(*_split_fingerprint(F.col("own")))).alias(
            "block", "value"
        ),
    )
    differing_bits = F.col("own").bitwiseXOR(F.col("fingerprint"))
    block_matches = [
        F.bit_count(block) <= max_distance // BLOCKS
        for block in _split_fingerprint(differing_bits)
    ]
    is_first_match = F.array_position(F.array(*block_matches), True) - 1 == F.col(
        "block"
    )
    pairs_df = probes_df.join(index_df, ["size", "block", "value"]).withColumn(
        "distance", F.bit_count(differing_bits)
    )
    return pairs_df.filter((F.col("distance") <= max_distance) & is_first_match)


def _weighted_jaccard() -> Column:
    """Compute the weighted Jaccard similarity between `item_bag` and a window of `slots` shingles.

    The `window` column holds only the in-vocabulary shingles.
    """

    def with_window_count(entry: Column) -> Column:
        window_count = F.size("window") - F.size(
            F.array_remove("window", entry.shingle)
        )
        return entry.withField("found", window_count)

    def compute_similarity(bag: Column) -> Column:
        def sum_by(func) -> Column:
            return F.aggregate(bag, _long(0), lambda acc, entry: acc + func(entry))

        intersection_weight = sum_by(
            lambda entry: entry.each * F.least(entry["count"], entry.found)
        )
        union_weight = sum_by(
            lambda entry: entry.each * F.greatest(entry["count"], entry.found)
        )
        return intersection_weight / (
            union_weight
            + _FULL_WEIGHT * (F.col("slots") - sum_by(lambda entry: entry.found))
        )

    return let(F.transform("item_bag", with_window_count), compute_similarity)
