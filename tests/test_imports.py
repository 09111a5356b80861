"""Test importing Spark event logs and build artifacts in their native file formats."""

import json
import subprocess
import sys

from lineloom.plans import builds, imports
from tests.builders import at
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.small_platform import SECRET, build_documents

# Writes a, derives b from a, then fails to write c from both. Logged scan metadata is truncated to one path.
APPLICATION_SCRIPT = """
import contextlib, sys
from pyspark.sql import SparkSession

folder = sys.argv[1]
settings = {"spark.ui.enabled": False, "spark.eventLog.enabled": True, "spark.eventLog.dir": f"{folder}/logs"}
spark = SparkSession.builder.master("local[2]").appName("Nightly Load").config(map=settings).getOrCreate()
spark.conf.set("spark.sql.maxMetadataStringLength", len(f"[file:{folder}/a, ...]"))
spark.range(10).write.parquet(f"{folder}/a")
numbers = spark.read.schema("id long")
numbers.parquet(f"{folder}/a").where("id < 4").distinct().write.mode("overwrite").parquet(f"{folder}/b")
with contextlib.suppress(Exception):
    numbers.parquet(f"{folder}/a", f"{folder}/b").selectExpr("1 / (id - id) AS x").write.parquet(f"{folder}/c")
spark.stop()
"""


def test_imports_lineage_and_statistics_from_real_spark_event_log(
    spark, tables, tmp_path
):
    (tmp_path / "logs").mkdir()
    subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)],
        check=True,
        capture_output=True,
        timeout=300,
    )
    for _ in range(2):
        events_df = imports.import_event_logs(
            spark, str(tmp_path / "logs"), tables.output_dir
        )

    end_events_df = events_df.filter("event_type != 'START'")
    assert_rows_equal(
        end_events_df.select("number", "event_type", "row_count"),
        [(0, "COMPLETE", 10), (1, "COMPLETE", 4), (2, "FAIL", None)],
    )
    assert (
        "nightly_load.execute_insert_into_hadoop_fs_relation_command",
    ) in collect_sorted_rows(end_events_df, "job_name")
    a, b, c = (str(tmp_path / name) for name in "abc")
    start_events = (
        tables.stored("history_events")
        .filter("event_type = 'START'")
        .orderBy("number")
        .collect()
    )
    assert [
        [dataset.name for dataset in row.inputs + row.outputs] for row in start_events
    ] == [[a], [a, b], [a, c]]


def test_imports_target_directories_as_build_artifacts(spark, tables, tmp_path):
    for folder, artifact_names in {
        "whole": ["manifest", "run_results", "catalog"],
        "half": ["manifest"],
    }.items():
        (tmp_path / "builds" / folder).mkdir(parents=True)
        for name in artifact_names:
            (tmp_path / "builds" / folder / f"{name}.json").write_text(
                build_documents()[f"{name}_json"] + "\n"
            )
    (tmp_path / "builds" / "notes.txt").write_text("not an artifact")
    # The password is a dummy test value.
    profile = {"type": "redshift", "host": "h", "port": 5439, "password": SECRET}
    for _ in range(2):
        artifacts_df = imports.import_build_folders(
            spark, str(tmp_path / "builds"), tables.output_dir, "shop", profile
        )

    assert (at(8), at(9)) in collect_sorted_rows(
        artifacts_df, "started_at", "finished_at"
    ) and artifacts_df.count() == 2
    assert SECRET not in tables.all_output()
    edges = collect_sorted_rows(
        builds.build_model_edges(spark, tables.output_dir),
        "dataset_namespace",
        "output_name",
    )
    assert edges == [
        ("redshift://h:5439", "dw.public.broken"),
        ("redshift://h:5439", "dw.public.daily"),
    ]
