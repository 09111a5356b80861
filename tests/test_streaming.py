"""Tests for streaming jobs across micro-batches, late events, failures and restarts."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from lineloom.sinks.delivery import FolderSink
from lineloom.streaming import activity, gateway, run_tracking
from lineloom.streaming.runner import run_stream
from tests.builders import at, event, make_inbox_rows, payload, make_uuid
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def with_a_crash(tables, monkeypatch):
    """Return a runner that crashes a job between writing a batch and committing its offsets, then restarts it."""

    def run_stream_with_crash(stream_df, on_batch, *args):
        def write_and_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        run_stream(stream_df, write_and_crash, *args)

    def crash_and_restart(job, **options):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(f"{job.__module__}.run_stream", run_stream_with_crash)
            tables.run(job, **options)
        return tables.run(job, **options)

    return crash_and_restart


def test_late_events_update_run_state(tables, with_a_crash):
    early_start = event("a", "START", 0, job="first name")
    tables.add("run_events", [event("a", "COMPLETE", 9), event("b", None, 1)])
    assert_rows_equal(
        collect_sorted_rows(tables.run(run_tracking.stream_run_state), "state"),
        [("COMPLETE",), ("RUNNING",)],
    )
    tables.add("run_events", [early_start, event("a", "FAIL", 8)])
    assert_rows_equal(
        with_a_crash(run_tracking.stream_run_state),
        [
            ("a", "ns", "first name", "FAIL", at(0), at(8), 3),
            ("b", "ns", "job", "RUNNING", None, None, 1),
        ],
    )


def test_duplicates_are_dropped_regardless_of_time_gap(tables, with_a_crash):
    tables.add(
        "run_events",
        [event("a", "START", 0), event("a", "START", 0), event("a", "OTHER", 1)],
    )
    tables.add("run_events", [event("a", "FAIL", 99_999)])
    tables.run(run_tracking.stream_dedupe_events, max_files=1)
    tables.add("run_events", [event("a", "START", 5), event("a", "COMPLETE", 1)])
    deduplicated_rows = collect_sorted_rows(
        with_a_crash(run_tracking.stream_dedupe_events), "event_type", "event_time"
    )
    assert_rows_equal(
        deduplicated_rows, [("START", at(0)), ("FAIL", at(99_999)), ("COMPLETE", at(1))]
    )


def test_timeout_alerts_fire_on_event_time_and_are_retracted_by_late_terminal_events(
    tables, with_a_crash
):
    start_events = [
        event("slow", "START", 0),
        event("late news", "START", 0),
        event("pending", "START", 30),
    ]
    tables.add("run_events", [*start_events, event("no start", "OTHER", 90)])
    assert_rows_equal(
        collect_sorted_rows(tables.run(run_tracking.stream_run_timeouts), "run_id"),
        [("slow",), ("late news",)],
    )
    tables.add(
        "run_events", [event("late news", "COMPLETE", 60), event("slow", "FAIL", 91)]
    )
    assert_rows_equal(
        with_a_crash(run_tracking.stream_run_timeouts),
        [("slow", at(0), at(60), at(91)), ("pending", at(30), at(90), None)],
    )


def test_late_event_updates_window_counts(tables, with_a_crash):
    tables.add(
        "run_events",
        [event("a", None, 0, received_at=at(10)), event("a", "OTHER", 9000)],
    )
    tables.run(activity.stream_window_counts)
    tables.add("run_events", [event("a", "OTHER", 45, received_at=at(9001))])
    counts_df = with_a_crash(activity.stream_window_counts)
    expected = [(at(start), 1, 0) for start in (-45, -30, -15, 8955, 8970, 8985, 9000)]
    expected += [(at(0), 2, 1), (at(15), 1, 1), (at(30), 1, 1), (at(45), 1, 1)]
    assert_rows_equal(
        collect_sorted_rows(counts_df, "window_start", "events", "late_events"),
        expected,
    )


def test_late_event_merges_two_sessions(tables, with_a_crash):
    tables.add(
        "run_events",
        [event("a", "START", 0), event("a", "FAIL", 60), event("a", None, 90.01)],
    )
    assert tables.run(activity.stream_job_sessions).count() == 3
    tables.add("run_events", [event("a", None, 30), event("b", None, 75, job="other")])
    expected = [
        ("job", at(0), at(60), 3, 1),
        ("job", at(90.01), at(90.01), 1, 0),
        ("other", at(75), at(75), 1, 0),
    ]
    assert_rows_equal(
        with_a_crash(activity.stream_job_sessions).drop("job_namespace"), expected
    )


def test_payloads_are_ingested_exactly_once(tables, with_a_crash):
    tables.add("event_inbox", make_inbox_rows(payload(), None))
    tables.run(gateway.stream_ingest_events)
    tables.add(
        "event_inbox",
        make_inbox_rows(
            payload(), payload(run={"runId": make_uuid(2)}), "", first_id=3
        ),
    )
    assert_rows_equal(
        with_a_crash(gateway.stream_ingest_events),
        [
            (at(0).date(), "START", 3, 2, at(0), at(0)),
            (at(0).date(), "rejected", 2, 0, None, None),
        ],
    )


@dataclass(frozen=True)
class UnreachableSink(FolderSink):
    def write(self, records_df, batch_id):
        raise ConnectionError("made-up outage")


def test_batch_is_committed_only_after_all_sinks_succeed(tables):
    payloads = ["", "two\r\nlines", "", None]
    tables.add("event_inbox", make_inbox_rows(*payloads))
    sinks = {
        "archive": FolderSink(f"{tables.output_dir}/archive"),
        "topic": UnreachableSink(""),
    }
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        tables.run(gateway.stream_fan_out_events, sinks=sinks)
    assert sinks["archive"].read(tables.spark).count() == 3
    expected = [
        (sink, record_id, "gate", payloads[record_id - 1])
        for sink in sinks
        for record_id in (1, 2, 3)
    ]
    assert_rows_equal(tables.run(gateway.stream_fan_out_events), expected)
