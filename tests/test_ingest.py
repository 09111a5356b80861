"""Test raw payload ingestion. The malformed payloads are synthetic test data."""

import json
from pathlib import Path

from lineloom.functions.documents import MAX_DEPTH, nesting_depth
from lineloom.plans import event_log
from lineloom.sources import inbox as raw
from tests.builders import (
    at,
    evaluate_expression,
    make_dataframe,
    make_inbox_rows,
    payload,
    make_uuid,
)
from tests.compare import assert_rows_equal, collect_sorted_rows

FULL_PAYLOAD = payload(
    eventType=None,
    eventTime="2024-03-05T01:00:00+02:00",
    run={
        "runId": make_uuid(1),
        "facets": {"team_notes": {"deep": [1, {"é": None}]}, "cut": "too large"},
    },
    inputs=[
        {
            "namespace": "db",
            "name": "a",
            "inputFacets": {"checked": {"rows": 9007199254740993}},
        }
    ],
    unknown=[1],
)

REJECTED_PAYLOADS = {
    None: ["malformed"],
    payload()[:-1]: ["malformed"],
    f"[\n{payload()}\r\n]": ["malformed"],
    payload() + "}]": ["malformed"],
    payload() + ',"x":1': ["malformed"],
    payload() + "}] junk": ["malformed"],
    payload() + ',"x"]': ["malformed"],
    payload().replace('"', "'"): ["malformed"],
    payload(extra="here").replace('"here"', "[" * MAX_DEPTH + "]" * MAX_DEPTH): [
        "beyond_limits"
    ],
    payload(run={"runId": ""}, eventType="start"): ["bad_run_id", "bad_event_type"],
    payload(run=..., job={"name": "job"}, eventTime=None): [
        "missing_run_id",
        "missing_job",
        "missing_time",
    ],
    payload(eventTime="2024-13-01T00:00:00", producer=...): [
        "bad_time",
        "missing_producer",
    ],
    payload(schemaURL=None, outputs=[{"name": "a"}]): [
        "missing_schema_url",
        "bad_dataset",
    ],
    payload(inputs=[None]): ["bad_dataset"],
}


def test_each_payload_is_ingested_or_quarantined_unchanged_exactly_once(tables):
    tables.add("event_inbox", make_inbox_rows(FULL_PAYLOAD, *REJECTED_PAYLOADS))
    tables.run(event_log.ingest_event_log)
    result_df = tables.run(event_log.ingest_event_log)

    assert_rows_equal(
        result_df.filter("accepted"),
        [(1, True, "OTHER", at(23 * 60), make_uuid(1), "ns", "job", 1, 0)],
    )
    assert_rows_equal(
        collect_sorted_rows(tables.stored("quarantine"), "payload", "violations"),
        REJECTED_PAYLOADS.items(),
    )
    assert Path(tables.output_dir, "events", "event_date=2024-03-04").is_dir()
    expected = [
        (inbox_id, violation)
        for inbox_id, violations in enumerate(REJECTED_PAYLOADS.values(), 2)
        for violation in violations
    ]
    assert_rows_equal(tables.run(event_log.event_violations), expected)


def test_preserves_large_deeply_nested_and_scalar_facets(tables):
    depth = MAX_DEPTH - 3
    raw_facets = {
        "long": json.dumps("x" * 20_000_001),
        "deep": "[" * depth + "]" * depth,
        "number": "1",
        "none": None,
    }
    raw_facets |= {text: json.dumps(text) for text in ("123", "true", "{oops")}
    json_members = ",".join(
        f'"{name}":{text or "null"}' for name, text in raw_facets.items()
    )
    tables.add(
        "event_inbox",
        make_inbox_rows(
            payload(run={"runId": make_uuid(1), "facets": "here"}).replace(
                '"here"', f"{{{json_members}}}"
            )
        ),
    )
    tables.run(event_log.ingest_event_log)
    assert [
        event.run_facets == raw_facets for event in tables.stored("events").collect()
    ] == [True]


def test_flattens_wide_and_deeply_nested_json(tables):
    wide_json = json.dumps(
        {"inputs": [{"name": f"[{i}", "facets": {}} for i in range(32_000)]}
    )
    tables.add(
        "event_inbox",
        make_inbox_rows(wide_json, '{"a":' * 1100 + "1" + "}" * 1100, "{}}]"),
    )
    leaves_df = tables.run(event_log.flatten_event_json)
    assert_rows_equal(leaves_df.groupBy("inbox_id").count(), [(1, 64_000), (2, 1)])
    assert evaluate_expression(
        tables.spark, nesting_depth("text"), [wide_json, '["\\"[["]', "1"]
    ) == [4, 1, 0]


def test_incremental_loads_append_idempotently(tables):
    late_arrival = at(7 * 24 * 60)
    tables.add(
        "event_inbox",
        [
            *make_inbox_rows(payload(), None),
            (3, late_arrival, "gate", payload()),
            (4, late_arrival, "gate", "{"),
        ],
    )
    accepted = (True, "START", at(0), make_uuid(1), 0, 0)
    rejected = (False, *[None] * 5)
    expected = [
        (1, 1, *accepted),
        (2, 1, *rejected),
        (3, 2, *accepted),
        (4, 2, *rejected),
    ]
    assert_rows_equal(tables.run(event_log.append_event_loads), expected)


def test_appends_second_file_of_bare_events(tables, tmp_path):
    for day, load_no in [(1, None), (2, None), (2, 2)]:
        (tmp_path / f"day{day}").write_text(payload(run={"runId": make_uuid(day)}))
        loaded_df = event_log.ingest_files(
            tables.spark, str(tmp_path / f"day{day}"), tables.output_dir, True, load_no
        )
    assert collect_sorted_rows(loaded_df, "load_no", "run_id") == [
        (1, make_uuid(1)),
        (2, make_uuid(2)),
    ]


def test_export_round_trip_preserves_unknown_facets(tables, tmp_path):
    accepted_df = raw.get_accepted_events(
        raw.validate_payloads(tables.add("event_inbox", make_inbox_rows(FULL_PAYLOAD)))
    )
    accepted_df.write.parquet(f"{tables.data_dir}/run_events.parquet")
    tables.run(event_log.export_canonical_events)
    event_log.ingest_files(
        tables.spark, f"{tables.output_dir}/export", tables.output_dir, bare=True
    )

    (event,) = tables.stored("events").collect()
    assert {
        name: json.loads(facet_json) for name, facet_json in event.run_facets.items()
    } == {
        "team_notes": {"deep": [1]},
        "cut": "too large",
    }
    assert event.inputs[0].input_facets == {"checked": '{"rows":9007199254740993}'}


def test_quarantines_malformed_gateway_log_line(tables, tmp_path):
    log_path = tmp_path / "gateway.log"
    log_path.write_text(
        json.dumps({"inbox_id": 1, "payload": payload()}) + '\n{"inbox_id": 2, "pay\n'
    )
    event_log.ingest_files(tables.spark, str(log_path), tables.output_dir)
    assert collect_sorted_rows(tables.stored("events"), "event_id") == [(1,)]
    assert collect_sorted_rows(tables.stored("quarantine"), "payload") == [
        ('{"inbox_id": 2, "pay',)
    ]


def test_kafka_records_get_distinct_inbox_ids(spark):
    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    records_df = make_dataframe(
        spark, schema, [(0, 1, at(0), b"gate", b"{}"), (1, 0, at(1), None, None)]
    )
    assert_rows_equal(
        raw.kafka_records_to_inbox(records_df),
        [(65536, at(0), "gate", "{}"), (1, at(1), None, None)],
    )
