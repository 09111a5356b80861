"""Tests for the returned and stored output of raw source jobs, using small hand-written datasets."""

import json
from pathlib import Path

import pytest

from lineloom.jobs import all_jobs
from lineloom.plans import all_sources, builds, databases, orchestration, run_reports
from lineloom.sources import extractors
from lineloom.sources.platform import Platform
from lineloom.streaming import run_tracking
from tests import small_platform
from tests.builders import at, fields_of, make_uuid
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.small_platform import POSTGRES, REGISTERED_RUN, SECRET

JOBS = all_jobs()


@pytest.fixture
def platform(tables):
    return small_platform.write_source_tables(tables)


def by(df, *key_columns: str) -> dict:
    return {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in df.collect()
    }


@pytest.mark.parametrize(
    "name", ["task_start_events", "task_instance_events", "build_model_events"]
)
def test_event_jobs_are_idempotent(platform, name):
    first_run_rows = collect_sorted_rows(platform.run(JOBS[name]))
    assert first_run_rows
    assert_rows_equal(platform.run(JOBS[name]), first_run_rows)


def test_task_start_events_include_schedule_and_source_facets(platform):
    platform.run(orchestration.task_start_events)
    start_event = by(platform.stored("task_starts"), "instance_id")[1]
    assert fields_of(start_event.run_facets) == {
        "parentRun": {
            "run": {"runId": "scheduled_1"},
            "job": {"namespace": "default", "name": "nightly.task1"},
        },
        "nominalTime": {"nominalStartTime": "2024-03-04T00:00:00.000000Z"},
        "airflow_version": {"operator": "PostgresOperator"},
        "airflow_runArgs": {"externalTrigger": False},
    }
    location = fields_of(start_event.job_facets)["sourceCodeLocation"]
    assert location["url"] == "https://git.example/team/jobs/blob/c0ffee/nightly.py"
    assert ("nightly.task1", "scheduled_1", start_event.run_id) in collect_sorted_rows(
        platform.stored("task_run_ids")
    )


def test_finished_tasks_reuse_registered_run_or_emit_start_event(platform):
    events = by(
        platform.run(orchestration.task_instance_events), "instance_id", "event_type"
    )
    assert [
        event_type for instance_id, event_type in sorted(events) if instance_id <= 2
    ] == ["COMPLETE", "FAIL", "START"]
    assert events[1, "COMPLETE"].run_id == REGISTERED_RUN
    assert events[3, "START"].event_time == events[3, "COMPLETE"].event_time
    start_events = by(platform.run(orchestration.task_start_events), "instance_id")
    assert (
        events[2, "START"].run_id == events[2, "FAIL"].run_id == start_events[2].run_id
    )


def test_sql_task_metadata_has_ordered_fields_on_outputs_only(platform):
    platform.run(orchestration.task_sql_lineage)
    task = by(platform.stored("sql_task_metadata"), "instance_id")[1]
    source_facet = {"dataSource": {"name": POSTGRES, "uri": f"{POSTGRES}/shop"}}
    schema_facet = {
        "schema": {"fields": [{"name": "week"}, {"name": "total", "type": "numeric"}]}
    }
    assert [(dataset.name, fields_of(dataset.facets)) for dataset in task.inputs] == [
        ("shop.public.sales", source_facet)
    ]
    assert [(dataset.name, fields_of(dataset.facets)) for dataset in task.outputs] == [
        ("shop.public.totals", source_facet | schema_facet)
    ]
    assert collect_sorted_rows(
        platform.stored("unreadable_task_sql"), "instance_id", "reason"
    ) == [(3, "with_name_without_as")]


def test_warehouse_tasks_have_statistics_or_error_facets(platform):
    lineage_df = platform.run(orchestration.task_warehouse_lineage).drop("job_name")
    assert_rows_equal(
        lineage_df,
        [
            (4, "scheduled", "query", 100, 0, 1, "p.d.out"),
            (5, None, "no_job_id", None, None, 0, None),
        ],
    )
    tasks = by(platform.stored("warehouse_task_metadata"), "instance_id")
    assert fields_of(tasks[4].run_facets)["bigQuery_job"] == {
        "cached": False,
        "billedBytes": 100,
    }
    assert fields_of(tasks[4].outputs[0].output_facets) == {
        "outputStatistics": {"rowCount": 0, "size": 8}
    }
    assert fields_of(tasks[5].run_facets) == {
        "bigQuery_error": {
            "clientError": "no usable job document: no_job_id",
            "parserError": "no_text",
        }
    }


def test_warehouse_datasets_are_deduplicated_and_unusable_jobs_quarantined(platform):
    platform.run(databases.warehouse_job_lineage)
    assert_rows_equal(
        platform.stored("warehouse_datasets").drop("dataset_namespace"),
        [
            ("p.d.in", None, None, None),
            ("p.d.out", [{"name": "k", "type": "INT64"}], 0, 16),
        ],
    )
    assert_rows_equal(
        platform.stored("unusable_jobs"), [("running", "running"), ("cut", "invalid")]
    )


def test_source_code_can_be_omitted_and_unsupported_repositories_are_reported(platform):
    assert (
        platform.run(orchestration.task_source_facets, withhold_code=True)
        .dropna(subset="source_code")
        .isEmpty()
    )
    assert collect_sorted_rows(platform.stored("unusable_repositories")) == [
        ("ftp://git.example/x", 1)
    ]


def test_custom_extractor_overrides_builtin(platform):
    custom_extractors = extractors.extractors_from_config(
        {"BashOperator": "lineloom.sources.extractors:locations_in_code"}
    )
    coverage_df = platform.run(
        orchestration.task_extractor_coverage, custom=custom_extractors
    )
    assert ("BashOperator", "custom", False) in collect_sorted_rows(
        coverage_df, "operator_class", "extractor", "unknown_source"
    )
    (copy_task,) = platform.stored("custom_task_metadata").collect()
    assert [tuple(dataset[:2]) for dataset in copy_task.inputs + copy_task.outputs] == [
        ("s3://in", "a"),
        ("gs://out", "/b/c"),
    ]
    assert collect_sorted_rows(
        platform.stored("tasks_without_lineage"), "instance_id"
    ) == [(7,)]


def test_newer_artifact_versions_are_stored_with_warning_and_older_rejected(
    platform, caplog
):
    platform.run(builds.build_artifact_check)
    assert "1 invocations have artifacts of a newer schema version" in caplog.text
    assert collect_sorted_rows(platform.stored("rejected_invocations")) == [
        ("too old", "bad_version")
    ]
    expected_counts = {
        "nodes": 6,
        "sources": 1,
        "parent_edges": 8,
        "results": 7,
        "test_metadata": 2,
        "catalog_stats": 3,
    }
    assert {
        name: platform.stored(name).count() for name in expected_counts
    } == expected_counts


def test_build_events_share_parent_run_and_include_all_facets(platform):
    wrapper_event = by(platform.run(builds.build_wrapper_events), "invocation_id")[
        "newer"
    ]
    assert wrapper_event.parent_run_id == make_uuid(6)
    assert collect_sorted_rows(platform.stored("malformed_parents")) == [
        ("too old", "only/two")
    ]

    child_events = by(
        platform.stored("build_events").filter("run_kind != 'invocation'"),
        "job_name",
        "event_type",
    )
    assert len(child_events) == 6
    assert {
        fields_of(event.run_facets)["parent"]["run"]["runId"]
        for event in child_events.values()
    } == {wrapper_event.run_id}
    assert child_events["dw.public.shop.broken.build.run", "FAIL"].outputs == []
    model_event = child_events["dw.public.shop.daily.build.run", "COMPLETE"]
    assert [dataset.name for dataset in model_event.inputs] == ["dw.public.sales"]
    assert fields_of(model_event.outputs[0].output_facets) == {
        "outputStatistics": {"rowCount": 12, "size": 2**62 + 1}
    }
    assert fields_of(model_event.outputs[0].facets)["schema"]["fields"] == [
        {"name": "z", "type": "TEXT"},
        {"name": "k", "type": "NUMBER", "description": "key"},
    ]
    tested_dataset = child_events["dw.public.shop.daily.build.test", "COMPLETE"].inputs[
        0
    ]
    assertion = {"assertion": "not_null", "success": False, "column": "k"}
    assert fields_of(tested_dataset.input_facets) == {
        "dataQualityAssertions": {"assertions": [assertion]}
    }


def test_invalid_build_results_are_quarantined_and_source_tests_are_optional(platform):
    platform.run(builds.build_model_events)
    rejected = collect_sorted_rows(
        platform.stored("rejected_models"), "unique_id", "reason"
    )
    assert rejected == [
        ("model.shop.gone", "unknown_node"),
        ("model.shop.odd", "unknown_status"),
    ]
    tests_df = platform.run(builds.build_test_events, include_sources=True)
    assert collect_sorted_rows(tests_df, "dataset_name", "success") == [
        ("dw.public.daily", False),
        ("dw.public.sales", True),
    ]
    assert collect_sorted_rows(
        platform.stored("rejected_tests"), "unique_id", "reason"
    ) == [("test.shop.bare", "no_test_metadata")]


def test_each_table_in_validated_query_has_metrics_and_assertions(platform):
    platform.run(databases.validation_run_events)
    events = by(platform.stored("validation_events"), "validation_id")
    first_input, second_input = events[1].inputs
    assert (
        len(events),
        first_input.name,
        second_input.name,
        first_input.input_facets,
    ) == (4, "s.a", "b", second_input.input_facets)
    facets = fields_of(first_input.input_facets)
    column_metrics = {"k": {"sum": 60.5, "count": 9, "quantiles": {"0.5": 3}}}
    assert facets["dataQualityMetrics"] == {
        "rowCount": 10,
        "columnMetrics": column_metrics,
    }
    successes = [
        assertion.get("success")
        for assertion in facets["dataQualityAssertions"]["assertions"]
    ]
    assert successes == [True, False, True, None, True]
    rejected = collect_sorted_rows(
        platform.stored("rejected_validations"), "validation_id", "reason"
    )
    assert rejected == [(2, "unreadable_results"), (4, "no_dataset")]


def test_validated_tables_include_catalog_schema(platform):
    common_fields = {"validated_at": at(5), "suite_name": "suite", "batch_id": "b1"}
    postgres_fields = {
        "validation_id": 5,
        "source_url": f"postgresql://ann:{SECRET}@DB:5432/shop",
        "table_name": "totals",
    }
    snowflake_fields = {
        "validation_id": 6,
        "source_url": "snowflake://ACCT/dw",
        "table_schema": "public",
        "table_name": "Sales",
    }
    platform.add(
        "validation_results",
        [common_fields | postgres_fields, common_fields | snowflake_fields],
    )
    assert_rows_equal(
        platform.run(databases.validation_dataset_fields).drop("dataset_namespace"),
        [
            (1, "s.a", 0, None, None),
            (1, "b", 0, None, None),
            (2, "p.d.out", 1, "k", "INT64"),
            (5, "totals", 1, "week", "UNKNOWN"),
            (5, "totals", 2, "total", "numeric"),
            (6, "public.Sales", 1, "AMOUNT", "NUMBER"),
        ],
    )
    assert SECRET not in platform.all_output()


def test_interrupted_backfill_resumes_and_merges_without_duplicates(
    platform, monkeypatch
):
    def simulate_outage(_):
        raise OSError("made-up outage")

    def list_converted_command_log_files() -> set[Path]:
        return set(
            Path(platform.output_dir, "converted/initial/source=command_log").iterdir()
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Platform, "task_events", simulate_outage)
        platform.run(all_sources.all_sources_backfill)
    files_before_resume = list_converted_command_log_files()
    custom_extractors = {"BashOperator": extractors.locations_in_code}
    merged_rows = collect_sorted_rows(
        platform.run(all_sources.all_sources_backfill, custom=custom_extractors)
    )
    assert_rows_equal(platform.run(all_sources.all_sources_backfill), merged_rows)
    assert list_converted_command_log_files() == files_before_resume

    events_df = platform.stored("run_events.parquet")
    assert dict(collect_sorted_rows(events_df.groupBy("source").count())) == {
        "run_events": 2,
        "event_inbox": 1,
        "scheduler_log": 1,
        "task_instances": 11,
        "warehouse_jobs": 2,
        "build_artifacts": 9,
        "validation_results": 4,
        "command_log": 5,
    }
    complete_event = by(events_df, "run_id", "event_type")[REGISTERED_RUN, "COMPLETE"]
    assert (
        json.loads(complete_event.job_facets["sql"]) == {"query": "as sent"}
        and "externalQuery" in complete_event.run_facets
    )
    assert [
        dataset.name for dataset in complete_event.inputs + complete_event.outputs
    ] == ["as sent", "shop.public.sales", "shop.public.totals"]
    assert by(events_df, "job_name")["nightly.task6"].outputs[0].namespace == "gs://out"
    assert SECRET not in platform.all_output()

    for job in (run_reports.run_state, run_tracking.stream_run_state):
        states = collect_sorted_rows(
            job(platform.spark, platform.output_dir), "run_id", "state", "ended_at"
        )
        assert (REGISTERED_RUN, "COMPLETE", at(2.1)) in states
