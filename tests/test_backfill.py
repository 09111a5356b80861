"""Test that merging events across sources and loads preserves all metadata."""

import json
import re

import pytest
from pyspark.sql import functions as F

from lineloom.operators.event_merge import (
    DERIVED,
    FIRST_ADDED_ID,
    SENT,
    STORED,
    to_event_versions,
    merge_duplicate_events,
)
from lineloom.plans import all_sources, facet_reports, lineage_graph
from lineloom.sinks import files
from lineloom.sources.tables import SCHEMAS, read_table
from tests import small_platform
from tests.builders import (
    Tables,
    at,
    dataset,
    event,
    facets,
    make_dataframe,
    make_inbox_rows,
    payload,
    make_uuid,
)
from tests.compare import assert_rows_equal, get_executed_plan, collect_sorted_rows

MIDNIGHT = 24 * 60


def write_raw_tables(spark, folder, output_dir: str, **rows: list) -> Tables:
    tables = Tables(spark, folder)
    tables.output_dir = output_dir
    for name in SCHEMAS:
        tables.add(name, rows.get(name, []))
    return tables


def make_run_start_record(storage_id: int, minutes: float) -> tuple:
    return (
        storage_id,
        make_uuid(storage_id),
        "flow",
        None,
        "RUN_START",
        1709510400.0 + 60 * minutes,
        None,
        None,
    )


def test_retried_incremental_load_merges_versions_and_matches_full_load(
    spark, tmp_path, monkeypatch
):
    def make_duplicate_event(**metadata) -> dict:
        return event("r", "OTHER", 3 * MIDNIGHT, **metadata)

    input_dataset = dataset(
        "x", role_facets=facets(rows="1"), schema="old", version="1"
    )
    first_batch = {
        "run_events": [
            make_duplicate_event(
                run_facets=facets(a="old", b="1"), inputs=[input_dataset]
            ),
            event("aside", "START", 3 * MIDNIGHT),
        ],
        "scheduler_log": [make_run_start_record(7, MIDNIGHT - 0.01)],
    }
    second_batch = {
        "run_events": [
            make_duplicate_event(
                run_facets=facets(a="new", b=None),
                inputs=[dataset("y"), dataset("x", schema="new")],
            )
        ],
        "event_inbox": make_inbox_rows(
            payload(run={"runId": make_uuid(7)}, eventTime="2024-03-05T00:00:01Z")
        ),
        "scheduler_log": [
            make_run_start_record(8, MIDNIGHT + 9),
            make_run_start_record(9, MIDNIGHT + 5),
        ],
    }
    incremental_dir = str(tmp_path / "stepwise")
    full_load_dir = str(tmp_path / "at once")
    write_raw_tables(spark, tmp_path / "1", incremental_dir, **first_batch).run(
        all_sources.all_sources_backfill
    )
    second_tables = write_raw_tables(
        spark, tmp_path / "2", incremental_dir, **second_batch
    )

    def fail_on_partition_overwrite(
        rows, path, *args, original_replace=files.replace_table
    ):
        if "event_date=" in path:
            raise OSError("made-up outage")
        return original_replace(rows, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(files, "replace_table", fail_on_partition_overwrite)
        second_tables.run(all_sources.all_sources_backfill, load="later")
    second_tables.run(all_sources.all_sources_backfill, load="later")
    combined_batch = {
        name: first_batch.get(name, []) + rows for name, rows in second_batch.items()
    }
    write_raw_tables(spark, tmp_path / "3", full_load_dir, **combined_batch).run(
        all_sources.all_sources_backfill
    )

    merged_df, expected_df = (
        read_table(spark, folder, "run_events").orderBy("event_id")
        for folder in (incremental_dir, full_load_dir)
    )
    assert (
        merged_df.drop("event_id").collect() == expected_df.drop("event_id").collect()
    )
    merged_event, *other_events = merged_df.collect()
    assert merged_event.event_id == first_batch["run_events"][0][
        "event_id"
    ] and merged_event.run_facets == {"a": "new", "b": "1"}
    assert [entry[1:] for entry in merged_event.inputs] == [
        ("x", {"schema": "new", "version": "1"}, {"rows": "1"}),
        ("y", {}, {}),
    ]
    assert [row.run_id for row in other_events] == [
        "aside",
        make_uuid(7),
        make_uuid(9),
        make_uuid(8),
    ]


def test_events_without_duplicates_are_shuffled_only_once(
    spark, tmp_path, settings, monkeypatch
):
    plans = []

    def capture_plan(rows, path, *args, original_replace=files.replace_table):
        if path.endswith("run_events.parquet"):
            rows.collect()
            plans.append(get_executed_plan(rows))
        return original_replace(rows, path, *args)

    monkeypatch.setattr(files, "replace_table", capture_plan)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {make_uuid(i): f"{i:05}" * 4000 for i in range(200)}
    events = [
        event(run_id, "START", 60 * n, run_facets=facets(bulk=text))
        for n, (run_id, text) in enumerate(texts.items())
    ]
    tables = write_raw_tables(
        spark, tmp_path, str(tmp_path / "output"), run_events=events
    )
    tables.run(all_sources.all_sources_backfill)

    # Only shuffles that include the facets are large enough to reach 1 MiB.
    (plan,) = plans
    assert len(re.findall(r"sizeInBytes=[\d.]+ MiB.*\n.*- Exchange", plan)) == 1
    assert_rows_equal(
        tables.stored("run_events.parquet").select("run_id", "run_facets.bulk"),
        texts.items(),
    )


@pytest.mark.parametrize("hot", [False, True])
def test_each_version_merges_into_one_event_despite_duplicates(spark, request, hot):
    def make_version(
        run_id: str,
        minutes: float,
        priority: int,
        event_id: int | None = None,
        **facet_values: str,
    ) -> dict:
        return event(
            run_id,
            "START",
            minutes,
            event_id=event_id,
            run_facets=facets(**facet_values),
            source=str(priority),
        )

    if hot:
        request.getfixturevalue("hot_keys")
    rows = [
        *[make_version("repeated", 1, STORED, i, last=str(i)) for i in range(1, 6)],
        make_version("repeated", 2, STORED, 6, again="1"),
        *[make_version("repeated", 2, DERIVED, derived="1")] * 3,
        make_version("moved", MIDNIGHT + 1, SENT, 1, both="sent"),
        make_version("moved", MIDNIGHT - 1, DERIVED, both="derived", derived="1"),
        make_version("lone", 3, DERIVED),
    ]
    events_df = make_dataframe(spark, f"{SCHEMAS['run_events']}, source string", rows)
    merged_rows = merge_duplicate_events(
        to_event_versions(events_df, F.col("source").cast("int"))
    ).collect()
    merged_rows.sort(key=lambda row: row.event_id)
    assert [
        (row.event_id, row.run_id, row.event_time, int(row.source), row.run_facets)
        for row in merged_rows
    ] == [
        (1, "repeated", at(1), STORED, {"last": "5", "derived": "1"}),
        (6, "repeated", at(2), STORED, {"again": "1"}),
        (FIRST_ADDED_ID, "lone", at(3), DERIVED, {}),
        (
            FIRST_ADDED_ID + 1,
            "moved",
            at(MIDNIGHT + 1),
            SENT,
            {"both": "sent", "derived": "1"},
        ),
    ]


def test_backfill_preserves_sample_facets_datasets_and_ids(spark, sample_dir, tmp_path):
    def is_strict_subset_of_backfill(job, *columns: str) -> bool:
        return set(collect_sorted_rows(job(spark, sample_dir), *columns)) < set(
            collect_sorted_rows(job(spark, str(tmp_path)), *columns)
        )

    keys = collect_sorted_rows(
        all_sources.all_sources_backfill(spark, sample_dir, str(tmp_path)),
        "run_id",
        "event_type",
        "event_time",
    )
    assert len(keys) == len(set(keys))
    assert is_strict_subset_of_backfill(
        facet_reports.latest_facets,
        "entity_kind",
        "run_id",
        "namespace",
        "name",
        "facet_name",
    )
    assert is_strict_subset_of_backfill(
        lineage_graph.job_dataset_edges,
        "job_name",
        "role",
        "dataset_namespace",
        "dataset_name",
    )
    assert is_strict_subset_of_backfill(facet_reports.logical_plan_nodes, "run_id")
    assert is_strict_subset_of_backfill(
        facet_reports.unknown_sources, "kind", "source_name"
    )
    original_run_ids, merged_run_ids = (
        dict(
            collect_sorted_rows(
                read_table(spark, path, "run_events"), "event_id", "run_id"
            )
        )
        for path in (sample_dir, tmp_path)
    )
    new_event_ids = merged_run_ids.keys() - original_run_ids.keys()
    assert len(merged_run_ids) == len(keys) and min(new_event_ids) > max(
        original_run_ids
    )
    assert all(
        original_run_ids[event_id] == merged_run_ids[event_id]
        for event_id in merged_run_ids.keys() - new_event_ids
    )


def test_derived_runs_merge_with_matching_live_runs(tables):
    def make_live_event(live_id: int, *args, **columns) -> dict:
        return event(*args, **columns) | {"live_id": live_id}

    small_platform.write_source_tables(tables).add(
        "live_events",
        [
            make_live_event(
                1, "own", "START", 0.02, execution_id=2, inputs=[dataset("only sent")]
            ),
            make_live_event(2, "build", "COMPLETE", 9, invocation_id="newer"),
            make_live_event(3, "unrelated", "START", 1),
        ],
    )
    merged_df = tables.run(all_sources.merge_live_events).filter(
        "run_id IN ('own', 'build', 'unrelated')"
    )
    assert_rows_equal(
        merged_df.select(
            "run_id",
            "event_type",
            "event_time",
            "source",
            "input_count",
            "output_count",
        ),
        [
            ("own", "START", at(0.02), "live_events", 1, 1),
            ("own", "FAIL", at(1), "command_log", 0, 1),
            ("build", "START", at(0), "build_artifacts", 0, 0),
            ("build", "COMPLETE", at(9), "live_events", 0, 0),
            ("unrelated", "START", at(1), "live_events", 0, 0),
        ],
    )
    model_events = (
        tables.stored("completed_events")
        .filter("job_name LIKE 'dw.public.%'")
        .collect()
    )
    assert {
        json.loads(row.run_facets["parent"])["run"]["runId"] for row in model_events
    } == {"build"}
