"""Test the results and output tables of event reports on small, hand-verified inputs."""

import json
from datetime import date

import pytest

from lineloom.jobs import all_jobs
from tests.builders import at, dataset, event, facets, make_uuid
from tests.compare import assert_rows_equal, collect_sorted_rows

JOBS = all_jobs()
DAY = date(2024, 3, 4)


@pytest.fixture
def run(tables):
    return lambda name, **options: tables.run(JOBS[name], **options)


def test_run_lifecycle_ordering_and_deduplication_reports(tables, run):
    producer_url = "https://git.example/tree/1.2/integration/engine"
    events = [
        event("sound", "START", 0, "billing.a", producer=producer_url),
        event("sound", "COMPLETE", 2, "billing.a", producer=producer_url),
        event(
            "sound",
            "COMPLETE",
            2,
            "billing.a",
            run_facets=facets(note="kept"),
            inputs=[dataset("a")],
        ),
        event("torn", "START", 10, "billing.a"),
        event("torn", "FAIL", 9, "billing.a"),
        event("torn", "COMPLETE", 11, "Billing.b"),
        event("idle", None, 5, "Billing.b"),
    ]
    event_ids = [row["event_id"] for row in events]
    events_df = tables.add("run_events", events)

    violations = [
        ("torn", violation, 1, 2)
        for violation in ("many_ends", "conflicting_ends", "end_before_start")
    ]
    assert_rows_equal(
        run("lifecycle_violations"),
        [*violations, ("idle", "no_start", 0, 0), ("idle", "no_end", 0, 0)],
    )
    assert_rows_equal(
        run("job_run_stats"),
        [
            ("ns", "billing.a", 2, 1, 1, 0, 0, 0.5, 120.0, 120.0),
            ("ns", "Billing.b", 1, 0, 0, 0, 1, None, None, None),
        ],
    )
    assert_rows_equal(
        run("event_time_order"),
        [("ns", "billing.a", 5, 1, 1, False), ("ns", "Billing.b", 2, 0, 1, False)],
    )
    assert_rows_equal(
        run("events_by_job_prefix").select("event_id", "seq"),
        zip(event_ids, range(1, 6)),
    )
    assert_rows_equal(
        run("producer_versions"),
        [
            (producer_url, "engine", "1.2", 2, 1, 1, at(0), at(2)),
            ("tests", None, None, 5, 3, 2, at(2), at(11)),
        ],
    )
    latest = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run("latest_run_events"), "run_id", "event_type", "event_id", "dropped"
        )
    }
    assert (len(latest), latest["sound", "COMPLETE"], latest["idle", "OTHER"]) == (
        6,
        (event_ids[2], 1),
        (event_ids[6], 0),
    )
    compacted_df = tables.stored("compacted_events").select(*events_df.columns)
    assert_rows_equal(
        compacted_df,
        collect_sorted_rows(events_df.filter(f"event_id != {event_ids[1]}")),
    )


def test_parent_runs_run_roots_and_nominal_lag(tables, run):
    def make_child_event(
        run_id: str, parent_id: str, facet_key: str = "parent", /, **job
    ) -> dict:
        return event(
            run_id,
            "START",
            1,
            "child",
            run_facets=facets(**{facet_key: {"run": {"runId": parent_id}, "job": job}}),
        )

    def make_scheduled_event(
        run_id: str, event_type: str, minutes: int, start: str, end: str
    ) -> dict:
        interval = {
            "nominalStartTime": f"2024-03-04T{start}:00Z",
            "nominalEndTime": f"2024-03-04T{end}:00Z",
        }
        return event(
            run_id, event_type, minutes, run_facets=facets(nominalTime=interval)
        )

    root_id = make_uuid(1)
    child_events = [
        make_child_event("b", root_id, namespace="up", name="job"),
        make_child_event("c", "b", "parentRun"),
        make_child_event("d", "gone"),
        make_child_event("e", "e"),
    ]
    scheduled_events = [
        make_scheduled_event(root_id, "START", 5, "00:00", "01:00"),
        make_scheduled_event("f", "OTHER", 95, "01:30", "late"),
    ]
    tables.add(
        "run_events", [*child_events, *scheduled_events, event(root_id, "FAIL", 6)]
    )

    assert_rows_equal(
        run("parent_runs"),
        [
            ("b", root_id, "up", "job", True, False, "RUNNING", "FAIL", "up"),
            ("c", "b", None, None, False, False, "RUNNING", "RUNNING", "ns"),
            ("d", "gone", None, None, False, True, "RUNNING", None, "ns"),
            ("e", "e", None, None, False, False, "RUNNING", "RUNNING", "ns"),
        ],
    )
    root_tree_rows = [
        (run_id, "root", root_id, depth)
        for depth, run_id in enumerate([root_id, "b", "c"])
    ]
    other_rows = [
        ("d", "external", "gone", 1),
        ("e", "cycle", None, None),
        ("f", "root", "f", 0),
    ]
    assert_rows_equal(run("run_roots"), root_tree_rows + other_rows)
    assert_rows_equal(
        run("nominal_lag"),
        [
            (root_id, "ns", "job", at(0), at(60), 300.0, 1800.0, "gap"),
            ("f", "ns", "job", at(90), None, None, None, None),
        ],
    )


def test_newer_facet_fully_replaces_older_facet(tables, run):
    newer_event = event(
        "r",
        "COMPLETE",
        5,
        run_facets=facets(
            externalQuery={"externalQueryId": "new"},
            **{"spark.exception": {"message": "a\nb"}},
        ),
        job_facets=facets(sourceCode={"language": "sh", "source": "ls"}, sql="cut {"),
        outputs=[
            dataset(
                "t", schema={"fields": [{"type": "int"}, {"name": "k", "type": "long"}]}
            )
        ],
    )
    late_arriving_event = event(
        "r",
        "START",
        1,
        received_at=at(10 * 24 * 60),
        run_facets=facets(
            externalQuery={"externalQueryId": "old", "source": "db"}, parentRun="{}"
        ),
        job_facets=facets(
            sql={"query": "select 1"}, documentation={"description": "Loads"}
        ),
        inputs=[
            dataset("t", schema={"fields": [{"name": "old"}]}),
            dataset("t"),
            dataset(None),
        ],
    )
    tables.add("run_events", [newer_event, late_arriving_event])

    latest_facets = collect_sorted_rows(run("latest_facets"), "facet_name", "event_id")
    newer_facets = [
        (name, newer_event["event_id"])
        for name in ("externalQuery", "spark.exception", "sourceCode", "sql", "schema")
    ]
    assert_rows_equal(
        latest_facets,
        newer_facets
        + [
            (name, late_arriving_event["event_id"])
            for name in ("parent", "documentation")
        ],
    )
    assert_rows_equal(
        run("job_registry_upsert"),
        [("ns", "job", at(1), at(5), "Loads", None, None, None, "sh", "ls")],
    )
    assert_rows_equal(run("dataset_fields"), [("db", "t", 2, "k", "long", None)])
    assert_rows_equal(run("run_context_facets"), [("r", "new", *[None] * 12)])
    assert_rows_equal(
        run("run_errors"), [("r", "spark.exception", at(5), "ns", "job", "a\nb", None)]
    )
    facet_names = (
        "externalQuery,parentRun,spark.exception",
        "documentation,sourceCode,sql",
    )
    assert_rows_equal(run("run_metadata"), [("r", 2, 1, 1, *facet_names)])
    (record,) = tables.stored("run_records").collect()
    for column in ("run_facets", "job_facets"):
        assert record[column] == dict(late_arriving_event[column]) | dict(
            newer_event[column]
        )


def test_facet_audits(tables, run):
    def make_sql_facet(version: str, **fields) -> list[tuple]:
        return facets(
            sql={
                "_producer": "p",
                "_schemaURL": f"https://s.example/{version}/SqlJobFacet.json",
                **fields,
            }
        )

    unknown_facet = {
        "_producer": "p",
        "_schemaURL": "u",
        "unknownItems": [{"name": "Op"}, {"name": "Op"}, {}],
    }
    events = [
        event("r", "OTHER", 1, job_facets=make_sql_facet(version, query=1))
        for version in ("1-2-10", "1-2-9", "1-1-0")
    ]
    events += [
        event(
            "s",
            "OTHER",
            2,
            job_facets=make_sql_facet("0-9-9"),
            run_facets=facets(unknownSourceAttribute=unknown_facet, a_b="["),
        ),
    ]
    tables.add("run_events", events)

    missing_fields = [("sql", "query"), ("a_b", "_producer"), ("a_b", "_schemaURL")]
    assert_rows_equal(
        run("facet_validation"),
        [(events[3]["event_id"], *pair) for pair in missing_fields],
    )
    assert_rows_equal(
        collect_sorted_rows(tables.stored("faulty_facets"), "facet_name", "facet_json"),
        [*make_sql_facet("0-9-9"), ("a_b", "[")],
    )
    impacts = {
        "1-2-10": "current",
        "1-2-9": "compatible",
        "1-1-0": "maybe",
        "0-9-9": "breaking",
    }
    unversioned = [
        (name, "unknown", 1, None) for name in ("a_b", "unknownSourceAttribute")
    ]
    assert_rows_equal(
        run("facet_schema_versions"),
        [("sql", version, 1, impact) for version, impact in impacts.items()]
        + unversioned,
    )
    url_audit_rows = collect_sorted_rows(
        run("facet_schema_url_audit"), "type_name", "is_pinned", "is_well_named"
    )
    assert url_audit_rows == [("SqlJobFacet", True, True)] * 4 + [("u", False, False)]
    assert_rows_equal(
        run("facet_key_audit"),
        [
            ("job", "sql", "standard", 4, 1),
            ("run", "a_b", "custom", 1, 1),
            ("run", "unknownSourceAttribute", "invalid", 1, 1),
        ],
    )
    assert_rows_equal(run("unknown_sources"), [("operator", "Op", 1, 1, at(2))])


def test_rejects_facet_when_required_field_has_wrong_type(tables, run):
    def make_event(run_id: str, start_time: str, row_count) -> dict:
        output = dataset(
            "t", role_facets=facets(outputStatistics={"rowCount": row_count})
        )
        return event(
            run_id,
            "OTHER",
            1,
            run_facets=facets(nominalTime={"nominalStartTime": start_time}),
            outputs=[output],
        )

    tables.add(
        "run_events",
        [
            make_event("good", "2024-03-04T00:00:00Z", 0),
            make_event("bad", "yesterday", "many"),
        ],
    )
    assert_rows_equal(
        run("typed_facet_tables"),
        [("run", "nominalTime", 1, 1), ("output", "outputStatistics", 1, 1)],
    )
    rejected = dict(
        collect_sorted_rows(
            tables.stored("typed_output_facets"), "run_id", "rejected_json"
        )
    )
    assert rejected == {"good": None, "bad": json.dumps({"rowCount": "many"})}


def test_lineage_graph_reports(tables, run):
    raw = ("file", "/raw")
    b = ("db", "b")
    c = ("db", "c")
    tables.add(
        "run_events",
        [
            event("old", "START", 0, inputs=[dataset("/raw", "file"), dataset(None)]),
            event("old", "FAIL", 1, outputs=[dataset("b")] * 2),
            event(
                "new",
                "OTHER",
                2,
                inputs=[dataset("b"), dataset("c")],
                outputs=[dataset("c")],
            ),
        ],
    )
    latest_edges = [("input", *b), ("input", *c), ("output", *c)]
    older_edges = [("input", *raw, 1, at(0), at(0)), ("output", *b, 1, at(1), at(1))]
    edges = older_edges + [(*edge, 1, at(2), at(2)) for edge in latest_edges]
    assert_rows_equal(
        run("job_dataset_edges"), [("ns", "job", *edge) for edge in edges]
    )
    assert_rows_equal(
        run("latest_job_edges"),
        [("ns", "job", *edge, "new", at(2)) for edge in latest_edges],
    )
    assert_rows_equal(
        run("dataset_edges"),
        [(*raw, *b, 1, at(1)), (*b, *c, 1, at(2)), (*c, *c, 1, at(2))],
    )
    assert_rows_equal(
        run("dataset_closure"), [(*raw, *b, 1), (*raw, *c, 2), (*b, *c, 1), (*c, *c, 1)]
    )
    assert_rows_equal(
        run("dataset_root_sources"), [(*b, *raw, 1, True), (*c, *raw, 2, True)]
    )


def test_merges_aliases_into_one_canonical_dataset(tables, run):
    table = ("postgres://h:5432", "d.s.t")
    aliases = [
        dataset("d.s.t", "postgresql://ann@h:5432"),
        dataset("d.s.t", table[0]),
        dataset("s3://lake/x/", "lake"),
    ]
    tables.add("run_events", [event("r", "START", 0, inputs=aliases)])
    assert_rows_equal(
        run("canonical_datasets").select("namespace", "uri", "spellings"),
        [(alias["namespace"], "postgres://h:5432/d.s.t", 2) for alias in aliases[:2]]
        + [("lake", "s3://lake/x", 1)],
    )
    assert (
        collect_sorted_rows(
            tables.stored("ambiguous_datasets"), "canonical_namespace", "canonical_name"
        )
        == [table] * 2
    )
    edges = collect_sorted_rows(
        tables.stored("canonical_job_edges"),
        "dataset_namespace",
        "dataset_name",
        "runs",
    )
    assert edges == [(*table, 1), ("s3://lake", "x", 1)]


def test_data_quality_volume_and_health_reports(tables, run):
    def make_check_event(run_id: str, minutes: int, metrics: dict, *outcomes) -> dict:
        assertions = {
            "assertions": [
                {"assertion": "unique", "success": outcome} for outcome in outcomes
            ]
        }
        quality_facets = facets(dataQuality=metrics, dataQualityAssertions=assertions)
        return event(
            run_id,
            "COMPLETE",
            minutes,
            "check",
            inputs=[dataset("t", role_facets=quality_facets)],
        )

    def make_write_event(run_id: str, event_type: str, minutes: int, **stats) -> dict:
        return event(run_id, event_type, minutes, outputs=[dataset("t", stats=stats)])

    column_metrics = {"columnMetrics": {"k": {"min": "n/a", "quantiles": {"0.5": 3}}}}
    writes = [
        make_write_event("w", "START", 0, rowCount=1),
        make_write_event("w", "COMPLETE", 30, rowCount=5, size=9),
        make_write_event("x", "FAIL", 40),
    ]
    checks = [
        make_check_event("b", 120, {"rowCount": 5}, True, False),
        make_check_event("a", 60, {"rowCount": 4} | column_metrics, True, None),
    ]
    tables.add("run_events", writes + checks)

    metrics = collect_sorted_rows(
        run("column_quality_metrics"), "run_id", "column_name", "metric", "value"
    )
    assert metrics == [
        ("a", "", "rowCount", 4.0),
        ("a", "k", "quantile_0.5", 3.0),
        ("b", "", "rowCount", 5.0),
    ]
    assert_rows_equal(
        run("metric_drift"),
        [("db", "t", "", "rowCount", "b", at(120), 5.0, 4.0, 1.0, 0.25)],
    )
    assert_rows_equal(
        run("assertion_pass_rate"), [("db", "t", "", "unique", DAY, 3, 2, 2 / 3)]
    )
    assert_rows_equal(run("dataset_write_volume"), [("db", "t", DAY, 1, 5, 9)])
    assert_rows_equal(run("dataset_health"), [("db", "t", 2, 1, at(30), 1.5, 1, 3, 1)])
