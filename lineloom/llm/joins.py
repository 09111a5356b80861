"""Join helpers that bound the cost per task: size-checked broadcasts and tiling of large buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct
from lineloom.operators.skew import skew_aware_lookup_join, get_shuffle_partitions
from lineloom.session import stage_as_table

# Tables of at most this many narrow rows are broadcast; larger ones use a shuffle join.
BROADCAST_ROWS_SETTING = "spark.lineloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

TILE_COLUMNS = ("host_slice", "probe_slice")


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a staged table if it is within the session's broadcast row limit.

    `row_count` may be an upper bound. If it is omitted, the rows are counted.
    """
    return (
        F.broadcast(df)
        if (df.count() if row_count is None else row_count)
        <= _get_broadcast_row_limit(df)
        else df
    )


def merge_duplicate_keys(
    df: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `merge` to rows with a duplicate `key`, without shuffling rows whose key is unique.

    `merge` must be an aggregation by `key` that leaves single-row groups unchanged. The keys,
    including null, are counted in a separate pass, so `df` is read up to three times. If there are
    too many duplicate keys to broadcast, all rows go through `merge`.
    """
    key_counts = df.groupBy(make_struct(key=key).alias("repeated")).count()
    duplicate_keys = stage_as_table(key_counts.filter("count > 1").select("repeated"))
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return df
    if num_duplicate_keys > _get_broadcast_row_limit(df):
        return merge(df)
    is_duplicate = make_struct(key=df[key]) == duplicate_keys["repeated"]
    unique_rows, duplicate_rows = (
        df.join(F.broadcast(duplicate_keys), is_duplicate, how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(merge(duplicate_rows))


def row_key(docs: DataFrame) -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return make_struct(doc_id=docs["doc_id"], text_hash=F.xxhash64(docs["text"]))


def ids_are_unique(docs: DataFrame) -> bool:
    """Return whether `doc_id` is unique and non-null, in which case it can be used instead of `row_key`."""
    return (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").count()
        == 0
    )


def number_duplicates(docs: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Return each row's `doc_id` and `text` with a zero-based `repeat` index that distinguishes duplicates.

    The numbering is deterministic across retries. Duplicates are counted and then regenerated in
    blocks of `block_rows`, which avoids gathering them all in one task.
    """

    def add_repeat_index(duplicates: DataFrame) -> DataFrame:
        block_start = F.col("first")
        last_index = F.col("count") - 1
        repeat_index = F.explode(
            F.sequence(block_start, F.least(block_start + block_rows - 1, last_index))
        )
        return (
            duplicates.groupBy("doc_id", "text")
            .count()
            .withColumn(
                "first",
                F.explode(
                    F.sequence(F.lit(0), last_index, F.lit(block_rows).cast("long"))
                ),
            )
            .repartition(get_shuffle_partitions(docs), "doc_id", "text", "first")
            .select("doc_id", "text", repeat_index.alias("repeat"))
        )

    return merge_duplicate_keys(
        docs.select("doc_id", "text", F.lit(0).cast("long").alias("repeat")),
        "doc_id",
        add_repeat_index,
    )


def assign_tiles(
    members: DataFrame, bucket_keys: Sequence[str], id_col: str, tile_rows: int | Column
) -> DataFrame:
    """Distribute the members of each bucket across tiles of about `tile_rows` hosts and as many probes.

    Every member is a probe, and those with `at_home` set are also hosts. Each (host, probe) pair in a
    bucket occurs in exactly one tile, keyed by `bucket_keys` and `TILE_COLUMNS`, where the rows are
    flagged `is_host` and `is_probe`. A normal bucket is a single tile, a hot bucket is split into
    many, and a bucket with no pair to compare is dropped. `members` is read twice.
    """
    slice_counts = alias_columns(
        hosts=F.ceil(F.count_if("at_home") / tile_rows),
        probes=F.ceil(F.count("*") / tile_rows),
    )
    bucket_sizes = (
        members.groupBy(*bucket_keys)
        .agg(*slice_counts, F.count("*").alias("size"))
        .filter("size > 1 AND hosts > 0")
    )
    bucket_sizes = broadcast_if_small(stage_as_table(bucket_sizes.drop("size")))

    host_slice, probe_slice = (
        F.pmod(F.xxhash64(id_col), count_col) for count_col in ("hosts", "probes")
    )
    all_host_slices, all_probe_slices = (
        F.sequence(F.lit(0), F.col(count_col) - 1) for count_col in ("hosts", "probes")
    )
    probe_tiles = F.transform(
        all_host_slices,
        lambda slice_id: make_struct(host_slice=slice_id, probe_slice=probe_slice),
    )
    other_probe_slices = F.filter(
        all_probe_slices, lambda slice_id: F.col("at_home") & (slice_id != probe_slice)
    )
    host_tiles = F.transform(
        other_probe_slices,
        lambda slice_id: make_struct(host_slice=host_slice, probe_slice=slice_id),
    )
    role_flags = alias_columns(
        is_host=F.col("at_home") & (F.col("host_slice") == host_slice),
        is_probe=F.col("probe_slice") == probe_slice,
    )
    tiled = skew_aware_lookup_join(members, bucket_sizes, bucket_keys).select(
        "*", F.inline(F.concat(probe_tiles, host_tiles))
    )
    return tiled.select(*members.columns, *TILE_COLUMNS, *role_flags)


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
