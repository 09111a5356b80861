"""Test JSON parsing, flattening, comparison and serialization. All malformed documents are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lineloom.functions.documents import MAX_DEPTH, json_root
from lineloom.functions.json_matching import ANY_DATE_TIME, ANY_VALUE
from lineloom.functions.times import (
    epoch_to_timestamp,
    event_time,
    format_iso_timestamp,
)
from lineloom.plans import event_log
from tests import brute_force
from tests.builders import (
    dataset,
    evaluate_expression,
    event,
    facets,
    make_inbox_rows,
    payload,
    make_uuid,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            "whole",
            {
                "9007199254740993": 9007199254740993,
                "12.0": 12,
                "1e3": 1000,
                "1.5": None,
                '"7"': None,
            },
        ),
        ("number", {"1.5": 1.5, "-2": -2.0, '"n/a"': None, "true": None, "null": None}),
        ("flag", {"true": True, "false": False, "1": None, '"true"': None}),
        ("text", {'"a\\n\\u00e9"': "a\né", '""': "", "7": "7", "null": None}),
        ("is_present", {"0": True, "[]": True, "{}": True, "null": False}),
    ],
)
def test_typed_accessors_return_null_on_type_mismatch(spark, reader, cases):
    texts = [f'{{"a.b": {value}}}' for value in cases]
    assert evaluate_expression(
        spark, getattr(json_root("text")["a.b"], reader), texts
    ) == list(cases.values())


def test_is_object_requires_exactly_one_json_object(spark):
    valid = ["{}", ' {\n"a": 1, "a": 2} ']
    invalid = [None, "", "[{}]", '"{}"', "{", "{} x", "{}{}", "{'a': 1}"]
    assert evaluate_expression(spark, json_root("text").is_object, valid + invalid) == [
        True
    ] * 2 + [False] * len(invalid)


def test_event_time_parses_supported_formats(spark):
    expected = "2024-03-04T05:06:07.250000Z"
    valid = [
        "2024-03-04T05:06:07.25Z",
        "2024-03-04T10:36:07.250+05:30",
        "2024-03-04T05:06:07.25",
        "1709528767250",
    ]
    invalid = ["2024-02-30T00:00:00Z", "2024-03-04", "now", "", "9" * 30, None]
    assert evaluate_expression(
        spark, format_iso_timestamp(event_time("text")), valid + invalid
    ) == [expected] * 4 + [None] * len(invalid)


def test_epoch_seconds_round_to_nearest_microsecond(spark):
    micros = F.unix_micros(epoch_to_timestamp(F.col("text").cast("double")))
    assert evaluate_expression(
        spark, micros, ["1709528270.37034", "0.9999996", "NaN"]
    ) == [1709528270370340, 1_000_000, None]


def test_flatten_keys_array_elements_by_name_when_available(tables):
    text = '{"a": 0, "a": [{"name": "x", "on": true}, {"name": 1}, null, []], "b.c": {}, "d": "{}"}'
    tables.add("event_inbox", make_inbox_rows(text, "[1]", '{"cut', None, "{}"))
    expected = [
        (1, "$.a[x].name", "string", "x", None),
        (1, "$.a[x].on", "boolean", "true", None),
        (1, "$.a[1].name", "number", None, 1.0),
        (1, "$.a[2]", "null", None, None),
        (1, "$.a[3]", "list", None, None),
        (1, "$.b.c", "object", None, None),
        (1, "$.d", "string", "{}", None),
        (5, "$", "object", None, None),
    ]
    assert_rows_equal(tables.run(event_log.flatten_event_json), expected)


def test_flatten_handles_deeply_nested_json(tables):
    tables.add("event_inbox", make_inbox_rows('{"a":[' * 100 + "0.1" + "]}" * 100))
    assert_rows_equal(
        tables.run(event_log.flatten_event_json),
        [(1, "$" + ".a[0]" * 100, "number", None, 0.1)],
    )


def test_flatten_reports_documents_exceeding_parser_limits(tables):
    deep_json = '{"a":' * (MAX_DEPTH + 1) + "1" + "}" * (MAX_DEPTH + 1)
    long_key_json = json.dumps({"a" * 60_000: 1})
    tables.add(
        "event_inbox",
        make_inbox_rows(
            deep_json, long_key_json, f"[{deep_json}]", '{"a": oops}', '{"a": null}'
        ),
    )
    expected = [
        (1, "$", "beyond_limits"),
        (2, "$", "beyond_limits"),
        (5, "$.a", "null"),
    ]
    assert_rows_equal(
        tables.run(event_log.flatten_event_json).select(
            "inbox_id", "path", "value_type"
        ),
        expected,
    )


def test_export_sorts_keys_and_drops_nulls_at_every_depth(tables):
    edge_case_facets = facets(
        z={"b": [None, {"x": None}, [], 1], "a": {"x": None}},
        é="no\njson",
        a=None,
        n=" null ",
        A=[],
    )
    full_event = event(
        "r",
        None,
        0,
        run_facets=edge_case_facets,
        job_facets=[],
        inputs=[None, {}, dataset('t"')],
        outputs=[],
    )
    tables.add(
        "run_events",
        [full_event, full_event | {"event_id": 0}, event("bare", "START", 0)],
    )
    event_time_field = '"eventTime":"2024-03-04T00:00:00.000000Z"'
    full_json = (
        f'{{{event_time_field},"inputs":[{{"facets":{{}},"name":"t\\"","namespace":"db"}}],'
        '"job":{"facets":{},"name":"job","namespace":"ns"},"outputs":[],"producer":"tests",'
        '"run":{"facets":{"A":[],"z":{"a":{},"b":[[],1]},"\\u00e9":"no\\njson"},"runId":"r"}}'
    )
    minimal_json = (
        f'{{{event_time_field},"eventType":"START",'
        '"job":{"name":"job","namespace":"ns"},"producer":"tests","run":{"runId":"bare"}}'
    )
    for _ in range(2):
        exported = collect_sorted_rows(
            tables.run(event_log.export_canonical_events), "event_json"
        )
        assert_rows_equal(exported, [(full_json,), (full_json,), (minimal_json,)])
        assert_rows_equal(
            tables.spark.read.text(f"{tables.output_dir}/export"), exported
        )


@pytest.fixture
def expectations(tables):
    actual_payloads = [
        payload(
            inputs=[{"name": "a", "size": 1}, {"name": "b", "size": None}], on=True
        ),
        payload(eventType="COMPLETE"),
        payload(),
        "not json",
    ]
    tables.add("event_inbox", make_inbox_rows(*actual_payloads))
    expected_payloads = [
        payload(
            eventTime=ANY_DATE_TIME,
            inputs=[{"name": "b", "size": ANY_VALUE}, {"name": "a", "size": 1.0}],
        ),
        payload(eventType="COMPLETE", run={"runId": make_uuid(9)}, producer="another"),
        payload(inputs=[{"name": "a"}], on=1, extra=ANY_VALUE),
        payload(eventType="FAIL"),
        '{"eventType": "STA',
    ]
    positions = [0, 1, 2, 1, 7]
    tables.add(
        "expected_events",
        [
            (n, "job", *pair)
            for n, pair in enumerate(zip(positions, expected_payloads), start=1)
        ],
    )
    return tables


def test_expected_events_are_matched_by_type_and_job(expectations):
    result_df = expectations.run(event_log.golden_event_check)
    assert_rows_equal(
        result_df,
        brute_force.golden_event_check(brute_force.InputTables(expectations.data_dir)),
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        "match",
        "match",
        "mismatch",
        "missing",
        "invalid",
    ]
    actual_inputs = json.dumps([{"name": "a", "size": 1}, {"name": "b", "size": None}])
    assert_rows_equal(
        collect_sorted_rows(
            expectations.stored("differences"), "path", "expected", "actual"
        ),
        [
            ("$.inputs", '[{"name": "a"}]', actual_inputs),
            ("$.on", "1", "true"),
            ("$.extra", f'"{ANY_VALUE}"', None),
        ],
    )


def test_expected_events_are_matched_by_position(expectations):
    result_df = expectations.run(event_log.golden_ordered_check)
    assert_rows_equal(
        result_df,
        brute_force.golden_ordered_check(
            brute_force.InputTables(expectations.data_dir)
        ),
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        "match",
        "match",
        "mismatch",
        "wrong_order",
        "invalid",
    ]
