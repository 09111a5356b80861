"""Tests for shard assignment and for the balance and stability of the shard lookup table."""

from collections import Counter

import pytest
import xxhash

from lineloom.llm import queries
from lineloom.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(64))
    assert (
        len(slot_counts) == 64
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(64)
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert (
        sum(old != new for old, new in zip(before, after) if old != 17)
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 101), (102, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle_or_python_udf(
    spark, sample_dir
):
    sharded_df = queries.document_shards(spark, sample_dir)
    lookup_table = build_lookup_table(64)
    rows = collect_sorted_rows(sharded_df, "doc_id", "slot", "shard")
    for doc_id, slot, shard in rows:
        id_hash = int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
        )
        assert (slot, shard) == (
            id_hash % TABLE_SIZE,
            lookup_table[id_hash % TABLE_SIZE],
        )
    plan = get_executed_plan(sharded_df)
    assert len(rows) == 1000 and "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "RDD")
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS, more=[(None, "a"), (None, "b"), (1, "")]
    )
    write_shards(assign_shards(docs_df, 3, table_size=101), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs_df, "doc_id", "text"
    )
    assert (
        len(set(collect_sorted_rows(written_df, "doc_id", "shard")))
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert {shard for (shard,) in collect_sorted_rows(written_df, "shard")} <= {0, 1, 2}
    assert assign_shards(documents(spark, []), 3).count() == 0
