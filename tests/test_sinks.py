"""Tests for sinks, including repeated, replayed and interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.sinks import files, text
from lineloom.sinks.delivery import (
    RECORD_SCHEMA,
    FolderSink,
    KafkaSink,
    sinks_from_config,
)
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sinks.partitioned_table import PartitionedTable
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal

SCHEMA = "key string, value int"

EDGE_CASE_TEXTS = [
    "\ufeffmark",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    'x\\"y',
    " padded ",
    "\t",
    "#note",
    "null",
    "é表",
    "\0",
]


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(spark, SCHEMA, list(pairs))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "a table"),
        StructType.fromDDL(SCHEMA),
        ["key"],
        merge_after=3,
    )


def test_changes_apply_in_order_across_compaction(table, rows):
    assert table.read().isEmpty()
    table.upsert(rows(("a", 1), ("b", 2), (None, None)))
    table.update(F.col("value") > 1, {"value": F.col("value") * 10})
    table.delete(F.col("value") == 1)
    assert_rows_equal(table.read(), [("b", 20), (None, None)])
    table.merge(rows(("a", 3), (None, 4)), when_matched={"value": -F.col("value")})
    assert table.superseded_folders() == []
    table.upsert(rows(("c", 5)))
    assert_rows_equal(table.read(), [("a", 3), ("b", 20), ("c", 5), (None, -4)])
    assert_rows_equal(table.read(before=2), [("a", 1), ("b", 20), (None, None)])
    assert sorted(Path(folder).name for folder in table.superseded_folders()) == [
        f"{n}-since-{n}" for n in range(3)
    ]


def test_small_batches_do_not_rewrite_large_table(spark, table, rows):
    table.replace(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "int(id) AS value"),
        commit=95,
    )
    initial_size = files.get_folder_size_bytes(spark, table.path)
    table.delete(F.col("value") == 7)
    for i in range(8):
        table.upsert(rows((f"new {i % 6}", -i)))
    assert files.get_folder_size_bytes(spark, table.path) < 1.1 * initial_size
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert_rows_equal(
        table.read().agg(F.count("*"), F.min("value"), F.count_if(F.col("value") == 7)),
        [(50_005, -7, 0)],
    )


def test_read_lists_only_active_commit_dirs(table, rows, monkeypatch):
    for commit in (0, 150, 20_000):
        table.replace(rows(("a", commit)), commit)
    table.upsert(rows(("b", 1)))
    matching_paths_spy = Mock(side_effect=files.matching_paths)
    monkeypatch.setattr("lineloom.sinks.keyed_table.matching_paths", matching_paths_spy)
    assert_rows_equal(table.read(), [("a", 20_000), ("b", 1)])
    assert [
        call.args[1].removeprefix(table.path)
        for call in matching_paths_spy.call_args_list
    ] == ["", "/20000", "/20000/20000"]


def test_replayed_batch_overwrites_previous_attempt(table, rows):
    table.upsert_batch(rows(("a", 1)), 0)
    table.upsert_batch(rows(("b", 2)), 1)
    table.upsert_batch(rows(("c", 3)), 1)
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_failed_upsert_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = (
        rows(("a", 2), ("b", 3))
        .repartition(2)
        .withColumn("value", F.raise_error("stopped").cast("int"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(rows(("b", 3)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 3)])


def test_insert_new_rows_skips_existing_keys(rows, tmp_path):
    files.insert_new_rows(rows(("a", 1), (None, 2)), str(tmp_path / "t"), ["key"])
    stored_df = files.insert_new_rows(
        rows(("a", 9), (None, 9), ("b", 3)), str(tmp_path / "t"), ["key"]
    )
    assert_rows_equal(stored_df, [("a", 1), (None, 2), ("b", 3)])


def test_partition_overwrite_leaves_other_partitions_untouched(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "key")
    table.replace(
        rows(("kept", 1), ("new", 2), ("a/b", 3), ("", 4), (None, 5), ("007", 6))
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "key=kept").iterdir()
    }
    table.overwrite_present(rows(("new", 7), ("new", 7)))
    table.overwrite_where("a/b", rows(("kept", 8)))
    assert_rows_equal(
        table.read(),
        [("kept", 1), ("new", 7), ("new", 7), ("", 4), (None, 5), ("007", 6)],
    )
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "key=kept").iterdir()
    } == mtimes_before


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, rows, tmp_path, multi_line):
    values = [
        *EDGE_CASE_TEXTS,
        "",
        None,
        *(["a\nb", "a\r\nb", "\r"] if multi_line else []),
    ]
    records = [(value, i or None) for i, value in enumerate(values)]
    text.write_csv(rows(*records), str(tmp_path))
    assert_rows_equal(text.read_csv(spark, str(tmp_path), SCHEMA, multi_line), records)


def test_text_round_trip_preserves_non_empty_lines(spark, rows, tmp_path):
    text.write_texts(
        rows(*[(value, 0) for value in [*EDGE_CASE_TEXTS, "a\rb\r\n\nc\n", "", None]]),
        "key",
        str(tmp_path),
    )
    assert_rows_equal(
        text.read_lines(spark, str(tmp_path)),
        [(line,) for line in [*EDGE_CASE_TEXTS, "a", "b", "c"]],
    )


def test_builds_sinks_from_config():
    config = {
        "archive": {"type": "folder", "path": "archive"},
        "topic": {"type": "kafka", "servers": "broker:9092", "topic": "events"},
        "own": {"type": "lineloom.sinks.delivery:FolderSink", "path": "own"},
    }
    expected = {
        "archive": FolderSink("archive"),
        "topic": KafkaSink("broker:9092", "events"),
        "own": FolderSink("own"),
    }
    assert sinks_from_config(config) == expected


def test_kafka_messages_are_deduplicated_on_read(spark):
    records = [(1, "gate", "a\nb"), (2, None, "")]
    messages_df = KafkaSink.as_messages(
        make_dataframe(spark, RECORD_SCHEMA, records * 2)
    )
    assert_rows_equal(KafkaSink.as_records(messages_df), records)
