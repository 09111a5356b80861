"""Shard rows by consistent hashing with a permutation-based lookup table, following Eisenbud et al., "Maglev" (2016).

Slot counts differ by at most one between shards, and adding or removing a shard remaps few other keys.
The table size is a parameter and does not grow with the data.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import quoted

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_000


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot. Shards claim their most preferred free slot in round-robin order.

    `shards` is a shard count or a sequence of shard ids. `size` must be prime, so that every
    preference order visits all slots, and should be at least 100 times the number of shards.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime below {MAX_TABLE_SIZE}")
    if not 0 < len(shard_ids) <= size:
        raise ValueError(
            "there must be at least one shard, and no more than there are slots"
        )
    preferences = {shard: _preference_order(shard, size) for shard in shard_ids}
    shard_by_slot = [None] * size
    for shard in islice(cycle(shard_ids), size):
        shard_by_slot[
            next(slot for slot in preferences[shard] if shard_by_slot[slot] is None)
        ] = shard
    return shard_by_slot


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, replacing any existing columns with those names.

    Assignment depends only on the key's type and value. Rows with equal keys, including null, share
    a shard, so choose a nearly unique key to avoid skew.
    """
    shard_by_slot = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_table = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    with_slot = df.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(quoted(key)), table_size).cast("int")
    )
    return with_slot.join(F.broadcast(lookup_table), "slot").select(
        *map(quoted, with_slot.columns), "shard"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard. Large shards span multiple files."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _preference_order(shard: int, size: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
