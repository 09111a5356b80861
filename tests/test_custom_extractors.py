"""Test that custom extractor errors are isolated to individual task instances and never fail the job."""

import pytest
from pyspark.sql import functions as F

from lineloom.plans import orchestration
from lineloom.sources.extractors import locations_in_code
from tests.builders import fields_of
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.small_platform import task

COPY_OPERATOR = "FolderCopyOperator"


def test_failed_and_empty_extractions_become_unknown_sources(tables):
    tables.add(
        "task_instances",
        [*[task(i, COPY_OPERATOR) for i in range(1, 5)], task(5, "BashOperator")],
    )
    folders = [
        (1, ["s3://b/in/", "s3://b/in", None, ""], "s3://b/in"),
        (2, ["/ok"], "/{{ day }}"),
        (3, None, ""),
        (5, [], "/x"),
    ]
    tables.add("task_folders", folders)
    extracted_rows = [
        (1, "extracted", role, "s3://b", "in", None) for role in ("input", "output")
    ]
    unknown_rows = [
        (i, outcome, "unknown", "", "", COPY_OPERATOR)
        for i, outcome in [(2, "failed"), (3, "empty"), (4, "empty")]
    ]
    assert_rows_equal(
        tables.run(orchestration.custom_extractor_lineage).drop("job_name"),
        extracted_rows + unknown_rows,
    )
    ((instance_id, job_name, error),) = collect_sorted_rows(
        tables.stored("failed_extractions")
    )
    assert (instance_id, job_name) == (2, "nightly.task2") and error.startswith(
        "ValueError"
    )


def raises_for_one_and_skips_another(instances):
    code = F.when(F.col("instance_id") == 2, F.raise_error("made-up fault")).otherwise(
        F.col("source_code")
    )
    return locations_in_code(
        instances.filter("instance_id != 3").withColumn("source_code", code)
    )


def cannot_build_its_query(instances):
    raise KeyError("made-up fault")


@pytest.mark.parametrize(
    ("extractor", "outcomes"),
    [
        (raises_for_one_and_skips_another, "extracted failed empty extracted"),
        (cannot_build_its_query, "failed " * 4),
    ],
)
def test_query_errors_are_isolated_per_instance(tables, extractor, outcomes):
    tables.add(
        "task_instances",
        [
            task(i, COPY_OPERATOR, source_code="cp s3://a/x s3://b/y")
            for i in range(1, 5)
        ],
    )
    tables.run(orchestration.task_extractor_coverage, custom={COPY_OPERATOR: extractor})
    metadata_rows = (
        tables.stored("custom_task_metadata").orderBy("instance_id").collect()
    )
    assert [row.outcome for row in metadata_rows] == outcomes.split()
    unknown_source_facet = {
        "unknownSourceAttribute": {
            "unknownItems": [{"name": COPY_OPERATOR, "type": "operator"}]
        }
    }
    for row in metadata_rows:
        assert (fields_of(row.run_facets), len(row.outputs)) == (
            ({}, 1) if row.outcome == "extracted" else (unknown_source_facet, 0)
        )
        assert ("made-up fault" in (row.error or "")) == (row.outcome == "failed")
