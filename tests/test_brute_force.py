"""Test jobs that have no reference SQL using row-by-row Python implementations, round trips and error bounds."""

import json
import math
import statistics
from collections import defaultdict
from pathlib import Path

import pytest

from lineloom.jobs import all_jobs
from lineloom.plans import event_log, facet_reports, quality, run_reports
from lineloom.streaming import run_tracking
from tests import brute_force
from tests.brute_force import InputTables, as_list, get_nested, is_number, load
from tests.compare import assert_rows_equal, collect_sorted_rows

JOBS = all_jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_python_reference(spark, data_dir, name):
    assert_rows_equal(
        JOBS[name](spark, data_dir), getattr(brute_force, name)(InputTables(data_dir))
    )


def test_export_contains_all_events_in_canonical_form(spark, data_dir):
    def parse_facets(raw_facets):
        def parse_value(text):
            return text if load(text) is None and text != "null" else load(text)

        return (
            None
            if raw_facets is None
            else {name: parse_value(text) for name, text in raw_facets.items()}
        )

    def build_datasets(row, role):
        return row[f"{role}s"] and [
            entry
            and {
                "namespace": entry["namespace"],
                "name": entry["name"],
                "facets": parse_facets(entry["facets"]),
                f"{role}Facets": parse_facets(entry[f"{role}_facets"]),
            }
            for entry in row[f"{role}s"]
        ]

    def canonicalize(value):
        if isinstance(value, dict):
            return {
                key: canonicalize(value[key])
                for key in sorted(value)
                if value[key] is not None
            }
        if isinstance(value, list):
            return [
                element
                for element in map(canonicalize, value)
                if element not in (None, {})
            ]
        return value

    expected = [
        (
            row["event_id"],
            row["run_id"],
            {
                "eventType": row["event_type"],
                "eventTime": f"{row['event_time']:%Y-%m-%dT%H:%M:%S.%fZ}",
                "run": {
                    "runId": row["run_id"],
                    "facets": parse_facets(row["run_facets"]),
                },
                "job": {
                    "namespace": row["job_namespace"],
                    "name": row["job_name"],
                    "facets": parse_facets(row["job_facets"]),
                },
                "inputs": build_datasets(row, "input"),
                "outputs": build_datasets(row, "output"),
                "producer": row["producer"],
                "schemaURL": row["schema_url"],
            },
        )
        for row in InputTables(data_dir).rows("run_events")
    ]
    exported = collect_sorted_rows(event_log.export_canonical_events(spark, data_dir))
    assert_rows_equal(
        [(*key, json.dumps(json.loads(line))) for *key, line in exported],
        [(*key, json.dumps(canonicalize(document))) for *key, document in expected],
    )


def test_plan_nodes_match_latest_logical_plan(spark, data_dir):
    latest_plans = {}
    for row in InputTables(data_dir).rows("run_events ORDER BY event_time, event_id"):
        if (text := get_nested(row, "run_facets", "spark.logicalPlan")) is not None:
            latest_plans[row["run_id"]] = as_list(get_nested(load(text), "plan"))
    nodes = collect_sorted_rows(facet_reports.logical_plan_nodes(spark, data_dir))
    assert (
        len({node[:2] for node in nodes})
        == len(nodes)
        == sum(map(len, latest_plans.values()))
    )
    for run_id, position, node_class, num_children, text in nodes:
        node = latest_plans[run_id][position]
        assert json.loads(text) == node
        assert node_class in (
            get_nested(node, "class"),
            json.dumps(get_nested(node, "class")),
        )
        assert num_children == (
            get_nested(node, "num-children")
            if is_number(get_nested(node, "num-children"))
            else None
        )


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles(estimates: dict[float, float], values: list[float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values)
            <= probability + 0.01
        )
        assert (
            sum(value <= estimate for value in values) / len(values)
            >= probability - 0.01
        )


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    line_items = InputTables(data_dir).rows("lineitem")
    profile = collect_sorted_rows(quality.profile_table_approx(spark, data_dir))
    assert sorted(row[0] for row in profile) == sorted(line_items[0])
    for column, row_count, null_count, distinct_count, *quantiles in profile:
        values = [item[column] for item in line_items if item[column] is not None]
        assert (row_count, null_count) == (
            len(line_items),
            len(line_items) - len(values),
        )
        assert_close_count(distinct_count, len(set(map(repr, values))))
        if is_number(values[0]):
            assert_quantiles(
                dict(zip((0.25, 0.5, 0.75, 0.99), quantiles)),
                list(filter(math.isfinite, values)),
            )
        else:
            assert quantiles == [None] * 4


def test_duration_quantiles_are_within_error_bounds(spark, data_dir):
    durations = defaultdict(list)
    for run in InputTables(data_dir).rows("run_state"):
        if (
            run["state"] == "COMPLETE"
            and run["started_at"]
            and run["duration_seconds"] >= 0
        ):
            durations[run["job_namespace"], run["job_name"]].append(
                run["duration_seconds"]
            )
    result = collect_sorted_rows(run_reports.job_duration_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(*job, len(values)) for job, values in durations.items()],
    )
    for row in result:
        assert_quantiles(dict(zip((0.5, 0.9, 0.99), row[3:])), durations[row[:2]])


def test_source_activity_is_within_error_bounds(spark, data_dir):
    dataset_refs = defaultdict(list)
    for row in InputTables(data_dir).rows("run_events"):
        for entry in (row["inputs"] or []) + (row["outputs"] or []):
            if entry and None not in (entry["namespace"], entry["name"]):
                ref = (
                    entry["name"],
                    (row["job_namespace"], row["job_name"]),
                    row["run_id"],
                )
                dataset_refs[entry["namespace"], row["event_time"].date()].append(ref)
    result = collect_sorted_rows(event_log.source_activity_approx(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(refs)) for key, refs in dataset_refs.items()],
    )
    for row in result:
        for estimate, values in zip(row[3:], zip(*dataset_refs[row[:2]])):
            assert_close_count(estimate, len(set(values)))


def test_duration_model_beats_median_baseline_on_held_out_runs(spark, data_dir):
    runs = InputTables(data_dir).rows("run_state")
    runs = [
        run
        for run in runs
        if run["state"] == "COMPLETE" and (run["duration_seconds"] or 0) > 0
    ]
    training_runs = [
        run for run in runs if run["started_at"].isoformat() < "2024-03-13"
    ]
    median = statistics.median(run["duration_seconds"] for run in training_runs)
    result = collect_sorted_rows(run_reports.run_duration_model(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(
        run["run_id"] for run in runs if run not in training_runs
    )
    model_error = statistics.mean(
        abs(math.log(predicted / actual)) for *_, actual, predicted in result
    )
    baseline_error = statistics.mean(
        abs(math.log(median / actual)) for *_, actual, _ in result
    )
    assert model_error < baseline_error


def test_stream_dedupe_keeps_one_input_event_per_run_and_type(spark, data_dir):
    columns = ("run_id", "event_type", "event_id", "event_time")
    input_events = InputTables(data_dir).rows(
        "run_events WHERE event_type IN ('START', 'COMPLETE', 'FAIL', 'ABORT')"
    )
    input_events = {tuple(row[column] for column in columns) for row in input_events}
    deduped_events = collect_sorted_rows(
        run_tracking.stream_dedupe_events(spark, data_dir)
    )
    assert set(deduped_events) <= input_events
    assert_rows_equal(
        [row[:2] for row in deduped_events], {row[:2] for row in input_events}
    )


def test_describe_tables_matches_parquet_files(spark, data_dir):
    spark_types = {
        "BIGINT": "long",
        "INTEGER": "integer",
        "VARCHAR": "string",
        "FLOAT[]": "array",
    }
    input_tables, expected = InputTables(data_dir), []
    for table in quality.DESCRIBED_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        size_bytes = sum(
            file.stat().st_size
            for file in (path.iterdir() if path.is_dir() else [path])
        )
        row_count = len(input_tables.rows(table))
        for ordinal, column in enumerate(
            input_tables.rows(f"(DESCRIBE {table})"), start=1
        ):
            data_type = spark_types.get(
                column["column_type"], column["column_type"].lower()
            )
            expected.append(
                (
                    table,
                    ordinal,
                    column["column_name"],
                    data_type,
                    row_count,
                    size_bytes,
                )
            )
    assert_rows_equal(quality.describe_tables(spark, data_dir), expected)
