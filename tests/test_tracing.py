"""Tests for lineage capture on DataFrame writes."""

import pytest

from lineloom.plans.traced import capture_write_lineage
from lineloom.sinks.tracing import ParentRun, LineageTracer
from tests.builders import fields_of, make_uuid
from tests.compare import assert_rows_equal


def test_sample_job_captures_lineage_for_each_write(tables):
    tables.add(
        "orders",
        [(1, "O"), (1, "O"), (2, "O"), (3, "F")],
        "o_custkey long, o_orderstatus string",
    )
    tables.add(
        "customer",
        [(1, None, "x"), (2, "HOME", "y")],
        "c_custkey long, c_mktsegment string, c_name string",
    )
    order_columns = "o_custkey,o_orderstatus"
    customer_columns = "c_custkey,c_mktsegment,c_name"
    assert_rows_equal(
        tables.run(capture_write_lineage),
        [
            (1, "input", "orders", "COMPLETE", order_columns, None, None),
            (1, "output", "open_orders", "COMPLETE", order_columns, "OVERWRITE", 3),
            (2, "input", "orders", "COMPLETE", order_columns, None, None),
            (2, "output", "open_orders", "COMPLETE", order_columns, None, 0),
            (3, "input", "open_orders", "COMPLETE", order_columns, None, None),
            (3, "input", "customer", "COMPLETE", customer_columns, None, None),
            (
                3,
                "output",
                "segment_orders",
                "COMPLETE",
                "c_mktsegment,order_count",
                "OVERWRITE",
                2,
            ),
            (4, "input", "customer", "FAIL", customer_columns, None, None),
            (4, "output", "segment_orders", "FAIL", customer_columns, None, None),
        ],
    )


def test_resolves_inputs_through_caches_views_and_subqueries(spark, tmp_path):
    parquet_path, json_path, output_path, events_path = (
        str(tmp_path / name) for name in ("a", "b", "target", "events")
    )
    spark.range(5).write.parquet(parquet_path)
    spark.range(2).write.json(json_path)
    cached_df = spark.read.parquet(parquet_path).cache()
    query = "WITH c AS (SELECT * FROM {a}) SELECT 1 / id AS x FROM c WHERE id IN (SELECT id FROM {b})"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        ratios_df = spark.sql(query, a=cached_df, b=spark.read.json(json_path))
        LineageTracer(
            events_path, parent=ParentRun(make_uuid(1), "ns", "nightly")
        ).write(ratios_df, output_path, "ratios", format="csv")
    cached_df.unpersist()

    start_event, end_event = (
        spark.read.parquet(events_path).orderBy("event_id").collect()
    )
    assert (start_event.event_type, end_event.event_type, start_event.run_id) == (
        "START",
        "FAIL",
        end_event.run_id,
    )
    assert [dataset.name for dataset in end_event.inputs + end_event.outputs] == [
        parquet_path,
        json_path,
        output_path,
    ]
    run_facets = fields_of(end_event.run_facets)
    assert "DIVIDE_BY_ZERO" in run_facets["spark.exception"]["message"]
    assert run_facets["parent"]["run"] == {"runId": make_uuid(1)}
    assert run_facets["spark_version"] == {"spark-version": spark.version}


def test_write_succeeds_when_lineage_sink_fails(spark, tmp_path, caplog):
    LineageTracer("no-such-file-system://events").write(
        spark.range(3), str(tmp_path / "numbers"), "count"
    )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert "lineage could not be reported" in caplog.text
