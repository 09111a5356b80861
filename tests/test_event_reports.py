"""Test reports over stored events using hand-written event histories."""

import math

import pytest

from lineloom.operators import registry
from lineloom.operators.facet_specs import FacetSpec, find_invalid_fields
from lineloom.plans import catalog, event_log, facet_reports, lineage_graph, run_reports
from tests.builders import at, dataset, event, facets
from tests.compare import assert_rows_equal, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def rename(minutes: float, old_name: str, new_name: str) -> dict:
    change = {
        "lifecycleStateChange": "RENAME",
        "previousIdentifier": {"namespace": "db", "name": old_name},
    }
    return event(
        f"rename {minutes}",
        "COMPLETE",
        minutes,
        outputs=[dataset(new_name, lifecycleStateChange=change)],
    )


def test_reused_name_does_not_extend_earlier_rename_chain(tables):
    renames = [
        (1, "b", "c"),
        (2, "a", "b"),
        (3, "c", "d"),
        (4, "x", "y"),
        (5, "y", "x"),
    ]
    tables.add("run_events", [rename(*args) for args in reversed(renames)])
    resolved_names = collect_sorted_rows(
        tables.run(catalog.resolve_renames), "old_name", "current_name", "hops"
    )
    assert resolved_names == [
        ("a", "b", 1),
        ("b", "d", 2),
        ("c", "d", 1),
        ("x", "x", 2),
        ("y", "x", 1),
    ]
    live_df = tables.run(catalog.dataset_state).filter("state = 'live'")
    assert collect_sorted_rows(live_df, "name") == [("b",), ("d",), ("x",)]


def test_schema_changes_use_event_time_order_and_skip_unparseable_schemas(tables):
    def make_write_event(minutes: float, schema) -> dict:
        return event("run", "OTHER", minutes, outputs=[dataset("t", schema=schema)])

    def make_schema(*fields) -> dict:
        return {
            "fields": [{"name": name, "type": data_type} for name, data_type in fields]
        }

    events = [
        make_write_event(
            3, make_schema(("b", None), ("c", "int"), ("c", "text"), (None, "int"))
        ),
        make_write_event(1, make_schema(("a", "int"), ("b", "int"))),
        make_write_event(2, '"too large"'),
    ]
    tables.add("run_events", events)
    changes = collect_sorted_rows(
        tables.run(catalog.schema_changes),
        "field_name",
        "change",
        "old_type",
        "new_type",
    )
    assert changes == [
        ("a", "removed", "int", None),
        ("b", "retyped", "int", None),
        ("c", "added", None, "int"),
    ]


def test_orders_versions_by_first_write_time(tables):
    def make_event(run_id: str, minutes: float, role: str, version: str) -> dict:
        return event(
            run_id,
            "OTHER",
            minutes,
            **{role: [dataset("t", version={"datasetVersion": version})]},
        )

    writes = [
        make_event("w1", 1, "outputs", "9"),
        make_event("w2", 2, "outputs", "10"),
        make_event("w3", 3, "outputs", "9"),
    ]
    tables.add(
        "run_events",
        [
            make_event("stale", 2, "inputs", "9"),
            make_event("early", 0, "inputs", "10"),
            *writes,
        ],
    )
    reads = collect_sorted_rows(
        tables.run(catalog.stale_version_reads),
        "run_id",
        "latest_version",
        "versions_behind",
    )
    assert reads == [("early", None, None), ("stale", "10", 1)]
    history_df = tables.run(catalog.dataset_version_history)
    assert_rows_equal(
        history_df,
        [("db", "t", "9", 1, at(1), "w1", 1), ("db", "t", "10", 2, at(2), "w2", 1)],
    )


def test_failure_impacts_downstream_datasets_until_job_succeeds(tables):
    def make_run_events(
        job: str, end_type: str, minutes: float, source: str, target: str
    ) -> list[dict]:
        start_event = event(
            f"{job} {minutes}",
            "START",
            minutes,
            job,
            inputs=[dataset(source), dataset(None)],
        )
        return [
            start_event,
            event(
                f"{job} {minutes}",
                end_type,
                minutes + 1,
                job,
                outputs=[dataset(target)],
            ),
        ]

    runs = [
        ("load", "FAIL", 0, "a", "b"),
        ("sum", "FAIL", 0, "b", "c"),
        ("sum", "COMPLETE", 5, "c", "b"),
    ]
    tables.add(
        "run_events", [run_event for run in runs for run_event in make_run_events(*run)]
    )
    impact = collect_sorted_rows(
        tables.run(lineage_graph.failure_impact), "job_name", "dataset_name", "hops"
    )
    assert impact == [("load", "b", 0), ("load", "c", 1)]


def test_run_tree_finishes_when_all_runs_finish(tables):
    def make_child_event(
        run_id: str, event_type: str, minutes: float, parent_id: str
    ) -> dict:
        return event(
            run_id,
            event_type,
            minutes,
            "child",
            run_facets=facets(parent={"run": {"runId": parent_id}}),
        )

    completed_events = [
        event("root", "START", 0),
        event("root", "COMPLETE", 1),
        make_child_event("a", "COMPLETE", 2, "root"),
    ]
    other_events = [
        make_child_event("b", "FAIL", 3, "a"),
        make_child_event("c", "START", 4, "elsewhere"),
        make_child_event("loop", "START", 0, "loop"),
    ]
    tables.add(
        "run_events", [*completed_events, *other_events, event("alone", "START", 0)]
    )
    assert_rows_equal(
        tables.run(run_reports.run_tree_summary),
        [
            ("root", False, "ns", "job", 3, 1, 0, 2, at(0), at(3)),
            ("elsewhere", True, None, None, 1, 0, 1, 1, at(4), None),
        ],
    )


def test_registry_upsert_is_idempotent_and_order_independent(tables):
    def make_job_event(minutes: float, **job_facets) -> dict:
        return event("run", "OTHER", minutes, job_facets=facets(**job_facets))

    old_event = make_job_event(
        1, documentation={"description": "old"}, sql={"query": "kept"}
    )
    events_df = tables.add(
        "run_events",
        [
            old_event,
            make_job_event(2, documentation={}, sql=None),
            event("x", None, 3, "other"),
        ],
    )
    late_df = events_df.filter(events_df.event_id == old_event["event_id"])
    recent_df = events_df.filter(events_df.event_id != old_event["event_id"])
    for batch_df in (recent_df, late_df, late_df):
        jobs_df = registry.merge_jobs(batch_df, tables.output_dir)
    assert_rows_equal(
        collect_sorted_rows(
            jobs_df, "job_name", "first_seen", "last_seen", "description", "sql_query"
        ),
        [("job", at(1), at(2), None, "kept"), ("other", at(3), at(3), None, None)],
    )


def test_incremental_registry_upsert_skips_events_before_cutoff(tables):
    def make_version_event(minutes: float, name: str, version: str) -> dict:
        return event(
            "run",
            "OTHER",
            minutes,
            outputs=[dataset(name, version={"datasetVersion": version})],
        )

    tables.add(
        "run_events", [make_version_event(1, "a", "1"), make_version_event(2, "b", "1")]
    )
    tables.run(catalog.dataset_registry_upsert, split_at=())
    tables.add(
        "run_events",
        [
            make_version_event(3, "a", "skipped"),
            make_version_event(MINUTES_PER_DAY, "b", "2"),
        ],
    )
    registry_df = tables.run(
        catalog.dataset_registry_upsert, since="2024-03-05", split_at=()
    )
    assert collect_sorted_rows(
        registry_df, "name", "first_seen", "dataset_version"
    ) == [("a", at(1), "1"), ("b", at(2), "2")]


def test_custom_facet_view_extracts_fields_and_quarantines_incomplete_facets(tables):
    fields = {
        "team": find_invalid_fields("owner.team", required=True),
        "tier": find_invalid_fields("tier", "bigint"),
    }
    spec = FacetSpec("team_owner", "dataset", fields)
    owner_facets = {
        "a": {"owner": {"team": "ops"}, "tier": "n/a"},
        "b": {"tier": 1},
        "c": "[]",
    }
    older_event = event(
        "run", "START", 0, inputs=[dataset("b", team_owner=owner_facets["a"])]
    )
    newer_event = event(
        "run",
        "OTHER",
        1,
        outputs=[
            dataset(name, team_owner=facet) for name, facet in owner_facets.items()
        ],
    )
    tables.add("run_events", [newer_event, older_event])
    assert_rows_equal(
        tables.run(facet_reports.custom_facet_view, spec=spec),
        [("db", "a", at(1), "ops", None)],
    )
    rejected = collect_sorted_rows(
        tables.stored("rejected_facets"), "name", "missing_fields", "facet_json"
    )
    assert rejected == [
        ("b", ["owner.team"], '{"tier": 1}'),
        ("c", ["owner.team"], "[]"),
    ]


def test_known_facets_are_typed_and_stored_under_standard_names(tables):
    metrics = facets(
        dataQuality={"rowCount": 5, "columnMetrics": {"k": {"quantiles": {"0.5": 2}}}}
    )
    tables.add(
        "run_events",
        [
            event(
                "run",
                "START",
                0,
                inputs=[dataset("t", role_facets=metrics, version={})],
            )
        ],
    )
    counts_df = tables.run(facet_reports.typed_facet_tables)
    assert_rows_equal(
        counts_df, [("input", "dataQualityMetrics", 1, 0), ("dataset", "version", 0, 1)]
    )
    typed_metrics = tables.stored("typed_input_facets").first().dataQualityMetrics
    assert (typed_metrics.row_count, typed_metrics.column_metrics["k"].quantiles) == (
        5,
        {"0.5": 2.0},
    )


def test_extracts_nodes_from_only_the_latest_plan_per_run(tables):
    def make_plan_event(run_id: str, minutes: float, plan_facet) -> dict:
        return event(
            run_id,
            "OTHER",
            minutes,
            run_facets=facets(**{"spark.logicalPlan": plan_facet}),
        )

    plan = {"plan": [{"class": "a.Join", "num-children": 2, "hint": [None]}, {}]}
    tables.add(
        "run_events",
        [
            make_plan_event("a", 1, plan),
            make_plan_event("a", 2, None),
            make_plan_event("b", 1, plan),
            make_plan_event("b", 2, ""),
        ],
    )
    join_json = '{"class":"a.Join","hint":[null],"num-children":2}'
    assert_rows_equal(
        tables.run(facet_reports.logical_plan_nodes),
        [("a", 0, "a.Join", 2, join_json), ("a", 1, None, None, "{}")],
    )


def test_approximate_counts_and_quantiles_are_exact_for_small_inputs(tables):
    inputs = [dataset("a"), dataset("a"), dataset("b"), dataset(None), None]
    start_events = [event(f"run {n}", "START", 0, inputs=inputs) for n in range(4)]
    end_events = [
        event("run 0", "COMPLETE", -1),
        *[event(f"run {n}", "COMPLETE", n) for n in (1, 2, 3, 3)],
    ]
    tables.add("run_events", start_events + end_events)
    assert_rows_equal(
        tables.run(event_log.source_activity_approx),
        [("db", at(0).date(), 12, 2, 1, 4)],
    )
    assert_rows_equal(
        tables.run(run_reports.job_duration_quantiles),
        [("ns", "job", 3, 120.0, 180.0, 180.0)],
    )


def make_completed_run_events(
    job: str, day: int, duration_minutes: float
) -> list[dict]:
    run_id = f"{job} {day}"
    return [
        event(run_id, "START", day * MINUTES_PER_DAY, job),
        event(run_id, "COMPLETE", day * MINUTES_PER_DAY + duration_minutes, job),
    ]


def test_duration_model_uses_job_and_weekday_and_ignores_outliers_and_holdout_runs(
    tables,
):
    training_runs = [
        ("a.load_x", day, 5 if day in (5, 6) else 900 if day == 2 else 10)
        for day in range(9)
    ]
    training_runs += [("a.check_x", day, 1) for day in range(5)]
    expected = {
        ("a.load_x", 9): 10,
        ("a.load_x", 12): 5,
        ("a.check_x", 9): 1,
        ("new.check_y", 9): 1,
    }
    runs = training_runs + [(*run, 777) for run in expected]
    tables.add(
        "run_events",
        [run_event for run in runs for run_event in make_completed_run_events(*run)],
    )
    predictions = dict(
        collect_sorted_rows(
            tables.run(run_reports.run_duration_model), "run_id", "predicted_seconds"
        )
    )
    for (job, day), minutes in expected.items():
        assert math.log(predictions[f"{job} {day}"] / (60 * minutes)) == pytest.approx(
            0, abs=0.15
        )


def test_prediction_is_null_without_training_runs(tables):
    tables.add("run_events", make_completed_run_events("job", 10, 1))
    assert collect_sorted_rows(
        tables.run(run_reports.run_duration_model),
        "actual_seconds",
        "predicted_seconds",
    ) == [(60.0, None)]
