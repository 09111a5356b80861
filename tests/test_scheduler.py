"""Tests for scheduler log processing, checked against a sequential reference implementation."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from lineloom.plans.orchestration import scheduler_log_events
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sources.scheduler import RUN_EVENT_TYPE_MAP, STEP_EVENT_TYPE_MAP
from lineloom.streaming.scheduler_tail import stream_scheduler_tail
from tests.builders import fields_of, make_uuid
from tests.compare import assert_rows_equal, collect_sorted_rows


def make_log_record(
    storage_id: int,
    event_type: str | None,
    run: str = make_uuid(1),
    step: str | None = "load",
) -> tuple:
    return (
        storage_id,
        run,
        "nightly",
        step,
        event_type,
        1709510400.0 + storage_id,
        "",
        "message",
    )


def generate_random_log() -> list[tuple]:
    rng = random.Random(3)
    event_types = [
        *RUN_EVENT_TYPE_MAP,
        *[*STEP_EVENT_TYPE_MAP, "STEP_START"] * 5,
        "ENGINE_EVENT",
        None,
    ]
    run_ids = [make_uuid(number) for number in (1, 1, 1, 2, 3, 4, 5)] + ["no uuid"]
    return [
        make_log_record(
            3 * i, *map(rng.choice, (event_types, run_ids, ["a", "b", "c", None]))
        )
        for i in range(400)
    ]


def replay_log_sequentially(log: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return each event's (storage_id, opened_by) pair and the runs still open at the end of the log."""
    events, open_runs, last_storage_ids = [], {}, {}
    for storage_id, run_id, _, step, event_type, *_ in log:
        if run_id == "no uuid" or not (
            event_type in RUN_EVENT_TYPE_MAP
            or (event_type in STEP_EVENT_TYPE_MAP and step)
        ):
            continue
        last_storage_ids[run_id], opened_by = storage_id, None
        if event_type == "RUN_START":
            open_runs[run_id] = {}
        elif event_type in RUN_EVENT_TYPE_MAP:
            open_runs.pop(run_id, None)
        else:
            opened_by = open_runs.setdefault(run_id, {}).setdefault(step, storage_id)
            if event_type != "STEP_START":
                del open_runs[run_id][step]
        events.append((storage_id, opened_by))
    return events, [
        (
            run_id,
            "nightly",
            last_storage_ids[run_id],
            len(steps),
            ",".join(sorted(steps)),
        )
        for run_id, steps in open_runs.items()
    ]


def test_tracks_attempts_of_skewed_run_and_resumes_after_storage_id(tables, hot_keys):
    log = generate_random_log()
    expected, _ = replay_log_sequentially(log)
    tables.add("scheduler_log", log)
    resumed_df = tables.run(scheduler_log_events, after=600)
    assert_rows_equal(
        collect_sorted_rows(resumed_df, "storage_id", "opened_by"),
        [row for row in expected if row[0] > 600],
    )

    events_df = tables.run(scheduler_log_events)
    assert_rows_equal(
        collect_sorted_rows(events_df, "storage_id", "opened_by"), expected
    )
    attempts = set(collect_sorted_rows(events_df.dropna(), "opened_by", "run_id"))
    assert (
        len(attempts) == len(dict(attempts)) == len({run_id for _, run_id in attempts})
    )


def test_steps_reference_parent_run_and_bad_records_are_quarantined(tables):
    bad_records = [
        make_log_record(2, "STEP_START", step=None),
        make_log_record(3, "RUN_START", run="17"),
        make_log_record(4, None, run="17"),
    ]
    tables.add("scheduler_log", [make_log_record(1, "STEP_START"), *bad_records])
    tables.run(scheduler_log_events)
    (step_event,) = tables.stored("scheduler_events").collect()
    assert step_event.job_name == "nightly.load"
    assert fields_of(step_event.run_facets) == {
        "parent": {
            "run": {"runId": make_uuid(1)},
            "job": {"namespace": "default", "name": "nightly"},
        }
    }
    reasons = collect_sorted_rows(tables.stored("bad_records"), "storage_id", "reason")
    assert reasons == [(2, "no_step_key"), (3, "run_id_is_no_uuid")]


def test_paginated_tail_matches_batch_output_after_crash(tables, monkeypatch):
    log = generate_random_log()
    tables.add("scheduler_log", log[100:200])
    tables.add("scheduler_log", log[:100])
    assert_rows_equal(
        tables.run(stream_scheduler_tail, page_records=120),
        replay_log_sequentially(log[:200])[1],
    )

    def crash_before_cursor_write(table, *args, original_replace=KeyedTable.replace):
        if table.path.endswith("cursor"):
            raise RuntimeError("made-up crash")
        original_replace(table, *args)

    tables.add("scheduler_log", log[200:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(KeyedTable, "replace", crash_before_cursor_write)
        tables.run(stream_scheduler_tail)
    assert_rows_equal(
        tables.run(stream_scheduler_tail, page_records=120),
        replay_log_sequentially(log)[1],
    )

    batch_df = tables.run(scheduler_log_events)
    assert_rows_equal(
        tables.stored("tailed_events").select(*batch_df.columns),
        collect_sorted_rows(batch_df),
    )


def test_tail_replays_late_records_and_skips_duplicates(tables):
    log = generate_random_log()
    tables.add("scheduler_log", log[1::2])
    tables.run(stream_scheduler_tail, page_records=60)
    tables.add("scheduler_log", log[::2])
    batch_df = tables.run(scheduler_log_events)
    expected = collect_sorted_rows(batch_df)
    for _ in range(2):
        assert_rows_equal(
            tables.run(stream_scheduler_tail), replay_log_sequentially(log)[1]
        )
        assert_rows_equal(
            tables.stored("tailed_events").select(*batch_df.columns), expected
        )
        tables.add("scheduler_log", log[:50])


def test_tail_can_stop_before_bad_record_and_resume(tables):
    log = [
        make_log_record(1, "RUN_START"),
        make_log_record(2, "STEP_START", step=None),
        make_log_record(3, "RUN_SUCCESS"),
    ]
    tables.add("scheduler_log", log)
    with pytest.raises(StreamingQueryException, match="before the bad record 2"):
        tables.run(stream_scheduler_tail, stop_at_bad=True)
    assert collect_sorted_rows(tables.stored("tailed_events"), "storage_id") == [(1,)]
    assert tables.run(stream_scheduler_tail).isEmpty()
    assert collect_sorted_rows(tables.stored("tailed_events"), "storage_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(tables.stored("tailed_bad_records"), "storage_id") == [
        (2,)
    ]
