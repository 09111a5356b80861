"""Tests that check the jobs' physical plans for operations that are expensive at scale."""

import re

import pytest

from lineloom.jobs import all_jobs
from lineloom.operators.facet_audit import count_schema_urls
from lineloom.sources.tables import read_table, spread
from lineloom.streaming.run_tracking import deduplicate_run_events
from tests.compare import get_executed_plan

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, sample_dir, settings):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda name: get_executed_plan(JOBS[name](spark, sample_dir))


def count_required_shuffles(plan: str) -> int:
    return plan.count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize(
    "name",
    [
        "run_state",
        "job_run_stats",
        "lifecycle_violations",
        "latest_job_edges",
        "source_activity_approx",
    ],
)
def test_unused_facet_columns_are_pruned(plan_of, name):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert read_schemas and not any("facets" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("event_violations", 0),
        ("flatten_event_json", 0),
        ("build_dataset_fields", 0),
        ("build_output_stats", 0),
        ("run_state", 1),
        ("latest_facets", 1),
        ("run_context_facets", 1),
        ("dataset_fields", 1),
        ("dataset_state", 1),
        ("warehouse_job_stats", 1),
        ("source_activity_approx", 1),
        ("dataset_write_volume", 2),
        ("assertion_pass_rate", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert count_required_shuffles(plan) == shuffles
    assert not re.search("Window|CartesianProduct|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "documents"),
    [("event_violations", 1), ("warehouse_job_stats", 1), ("build_output_stats", 3)],
)
def test_each_json_document_is_parsed_once(plan_of, name, documents):
    assert plan_of(name).count("from_json(ArrayType(VariantType") == documents


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each required shuffle in the plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )


def test_schema_audit_does_not_shuffle_facet_json(spark, sample_dir):
    (shuffled_columns,) = get_shuffled_columns(
        get_executed_plan(
            count_schema_urls(read_table(spark, sample_dir, "run_events"))
        )
    )
    assert "facet_json" not in shuffled_columns


def test_exported_documents_are_shuffled_once(plan_of):
    assert (
        sum(
            "event_json" in columns or "first#" in columns
            for columns in get_shuffled_columns(plan_of("export_canonical_events"))
        )
        == 1
    )


def test_deduplication_shuffles_events_once(spark, sample_dir, plan_of):
    events_df = read_table(spark, sample_dir, "run_events")
    plan = get_executed_plan(
        deduplicate_run_events(events_df, events_df.select("run_id", "event_type"))
    )
    assert sorted(columns.count("#") for columns in get_shuffled_columns(plan)) == [
        2,
        4,
    ]


def test_date_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(o_orderdate,1999-01-01" in plan_of(
        "yearly_growth_customers"
    )


def test_spread_repartitions_only_when_partitions_are_too_few(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=parallelism + 1)
    assert spread(df) is df
    assert spread(df.coalesce(1)).rdd.getNumPartitions() == parallelism
