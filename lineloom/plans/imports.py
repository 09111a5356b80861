"""Jobs that import logs and artifacts from other tools into tables.

Each job is idempotent: it inserts only new rows, so it can safely be rerun on the same folders.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lineloom.session import job, stage
from lineloom.sinks.files import insert_new_rows, replace_table
from lineloom.sources import build_artifacts, spark_history
from lineloom.sources.tables import get_table_path


@job
def import_event_logs(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Import a folder of Spark event logs into `history_events`; active runs get their end event in a later import."""
    return append_history_events(
        spark_history.read_log_files(spark, input_path), output_dir
    )


def append_history_events(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse event log lines and append new events to `history_events`. Unparseable lines are recorded by id only."""
    parsed_df = stage(spark_history.parse_lines(lines_df))
    replace_table(
        parsed_df.filter("unreadable").select("app_id", "line_id"),
        f"{output_dir}/unreadable_lines",
    )
    key_columns = [*spark_history.RUN_KEY, "event_type"]
    stored_df = insert_new_rows(
        spark_history.as_events(spark_history.records(parsed_df)),
        f"{output_dir}/history_events",
        key_columns,
    )
    return stored_df.select(
        *key_columns, "event_time", "job_name", "row_count", "size_bytes"
    )


@job
def import_build_folders(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    project_name: str,
    profile: Mapping,
) -> DataFrame:
    """Import the archived target folders of a project's builds into `build_artifacts`.

    `profile` identifies the warehouse by its `type`, and its `account` or `host`, `port` and `method`.
    """
    artifacts_df = build_artifacts.read_target_folders(
        spark, input_path, project_name, profile
    )
    stored_df = insert_new_rows(
        artifacts_df, get_table_path(output_dir, "build_artifacts"), ["invocation_id"]
    )
    return stored_df.select(
        "invocation_id", "project_name", "started_at", "finished_at"
    )
