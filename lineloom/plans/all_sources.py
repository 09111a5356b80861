"""Jobs that combine data from all raw sources."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions.columns import alias_columns, translate, union_all
from lineloom.functions.facets import HEADER_COLUMNS
from lineloom.operators import lineage
from lineloom.operators.event_merge import (
    DERIVED,
    SENT,
    STORED,
    to_event_versions,
    merge_duplicate_events,
)
from lineloom.operators.events import JOB
from lineloom.session import job, resolve_output_folder, run_concurrently, stage
from lineloom.sinks import files
from lineloom.sources.command_rules import CommandRule
from lineloom.sources.custom_extractors import Extractor
from lineloom.sources.extractors import ExtractorRegistry
from lineloom.sources.live import remap_to_live_run_ids
from lineloom.sources.platform import Platform
from lineloom.sources.tables import SCHEMAS, conform_to_schema, get_table_path

# Merge priority for sources of producer-emitted events. All other sources default to DERIVED.
SOURCE_PRIORITY = {"run_events": STORED, "event_inbox": SENT, "live_events": SENT}

_EVENTS_WITH_SOURCE_SCHEMA = f"{SCHEMAS['run_events']}, source string"

# Facets are JSON strings, which zstd compresses to just over half their size under Snappy.
_COMPRESSION = "zstd"


@job
def cross_source_lineage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_rules: Sequence[CommandRule] = (),
) -> DataFrame:
    """Build a single dataset lineage graph from scheduled SQL, warehouse jobs, engine plans and model builds.

    Writes `combined_edges`. Returns one row per pair of canonical dataset names, with the number of units of
    work that connect them in each tool. This is the only job that traces lineage across tools.
    """
    platform = Platform(spark, data_dir, extra_rules=extra_rules)
    edges = lineage.combine_lineage_edges(
        tasks=platform.task_datasets(),
        warehouse_jobs=platform.warehouse_datasets(),
        executions=platform.execution_datasets(),
        model_builds=platform.model_datasets(),
    )
    return files.replace_table(
        edges, f"{resolve_output_folder(spark, output_dir)}/combined_edges"
    )


@job
def all_sources_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "initial",
    custom: Mapping[str, Extractor] | None = None,
    extra_rules: Sequence[CommandRule] = (),
    withhold_code: bool = False,
) -> DataFrame:
    """Convert every raw source to run events and merge them into one deduplicated table.

    Each source is first converted into its own directory. Rerunning the same `load` skips completed
    steps, so an interrupted backfill can resume; it must finish before the next load starts. To ingest
    new raw data, use a new `load` name, which re-merges the affected runs. The merged table is
    `run_events.parquet`, so `output_dir` can serve as the `data_dir` of jobs that read events. Stored
    events keep their IDs, and facet keys and datasets from every version are preserved. Raw rows that
    cannot be converted to events are left for the source-specific job to quarantine.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    events_path = get_table_path(output_folder, "run_events")
    incomplete_path = f"{output_folder}/incomplete_events/{load}"
    if not files.is_write_complete(spark, incomplete_path):
        platform = Platform(
            spark, data_dir, ExtractorRegistry(custom or {}, withhold_code), extra_rules
        )
        versions = _to_prioritized_versions(
            _build_all_events(platform, f"{output_folder}/converted/{load}")
        )
        has_required_fields = reduce(and_, map(F.isnotnull, HEADER_COLUMNS))
        if files.matching_paths(spark, output_folder, "incomplete_events/*/_SUCCESS"):
            _merge_into(
                events_path,
                versions.filter(has_required_fields),
                f"{output_folder}/merged/{load}",
            )
        else:
            _write_merged_events(
                merge_duplicate_events(versions.filter(has_required_fields)),
                events_path,
            )
        # This table is written last, so it also serves as the load's completion marker.
        files.replace_table(
            versions.filter(~has_required_fields).hint("rebalance"), incomplete_path
        )
    return _summarize_events(
        files.read_table_or_empty(spark, events_path, _EVENTS_WITH_SOURCE_SCHEMA)
    )


@job
def merge_live_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich live events from builds and executions with events derived from their raw metadata.

    Reads `live_events`, `build_artifacts`, `command_log` and `stage_metrics`, and writes `completed_events`. A
    derived run is remapped to its first reported live run ID to avoid double counting, and fills in
    missing events, facets and datasets. Returns one row per merged event.
    """
    platform = Platform(spark, data_dir)
    live_events = platform.table("live_events").withColumnRenamed("live_id", "event_id")
    derived_by_source = {
        "build_artifacts": platform.build_events(),
        "command_log": platform.execution_events(),
    }
    remapped = remap_to_live_run_ids(
        union_all(
            _tag_with_source(source, events)
            for source, events in derived_by_source.items()
        ),
        live_events,
    )
    merged = merge_duplicate_events(
        _to_prioritized_versions(
            stage(remapped.unionByName(_tag_with_source("live_events", live_events)))
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/completed_events"
    return _summarize_events(_write_merged_events(merged, path))


def _merge_into(path: str, versions: DataFrame, staging_dir: str) -> None:
    """Re-merge the runs in `versions` and overwrite only the affected date partitions.

    These partitions are first written in full to `staging_dir`, so an interrupted overwrite can be retried.
    """
    spark = versions.sparkSession
    staged_events_path = f"{staging_dir}/events"
    dates_path = f"{staging_dir}/days"
    event_date = F.to_date("event_time").alias(files.EVENT_DATE)
    if not files.is_write_complete(spark, staged_events_path):
        existing_events = files.read_table_or_empty(
            spark, path, f"{_EVENTS_WITH_SOURCE_SCHEMA}, {files.EVENT_DATE} date"
        )
        affected_runs = stage(versions.select("run_id").distinct())
        versions = union_all(
            [
                versions,
                _to_prioritized_versions(
                    existing_events.join(affected_runs, "run_id", "semi"),
                    is_merged=True,
                ),
            ]
        )
        affected_dates = files.replace_table(
            versions.select(event_date).distinct(), dates_path
        )
        merged = merge_duplicate_events(
            versions, last_id=existing_events.agg(F.max("event_id")).first()[0] or 0
        )
        unchanged = existing_events.join(affected_dates, files.EVENT_DATE, "semi").join(
            affected_runs, "run_id", "anti"
        )
        files.replace_table(union_all([merged, unchanged]), staged_events_path)
    staged_events = files.read_table_or_empty(
        spark, staged_events_path, _EVENTS_WITH_SOURCE_SCHEMA
    )
    writer = (
        files.partition_by_event_date(staged_events)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, partitionBy=files.EVENT_DATE, compression=_COMPRESSION)
    # A partition becomes empty only when a derived event merges into a producer-emitted one across midnight.
    for (empty_date,) in (
        spark.read.parquet(dates_path)
        .subtract(staged_events.select(event_date))
        .toLocalIterator()
    ):
        files.replace_table(
            staged_events.limit(0), f"{path}/{files.EVENT_DATE}={empty_date}"
        )


def _tag_with_source(source: str, events: DataFrame) -> DataFrame:
    return conform_to_schema(events, "run_events").withColumn("source", F.lit(source))


def _to_prioritized_versions(events: DataFrame, is_merged: bool = False) -> DataFrame:
    return to_event_versions(
        events,
        F.coalesce(translate("source", SOURCE_PRIORITY), F.lit(DERIVED)),
        is_merged,
    )


def _write_merged_events(merged: DataFrame, path: str) -> DataFrame:
    """Write time-range-partitioned events by date, sorting by job so that similar events compress better."""
    with_date = merged.select(
        *StructType.fromDDL(_EVENTS_WITH_SOURCE_SCHEMA).names,
        F.to_date("event_time").alias(files.EVENT_DATE),
    )
    sorted_events = with_date.sortWithinPartitions(files.EVENT_DATE, *JOB, "event_time")
    return files.replace_table(sorted_events, path, [files.EVENT_DATE], _COMPRESSION)


def _summarize_events(events: DataFrame) -> DataFrame:
    return events.select(
        "source",
        *HEADER_COLUMNS,
        *alias_columns(
            input_count=F.size("inputs"),
            output_count=F.size("outputs"),
            run_facet_names=F.array_join(F.sort_array(F.map_keys("run_facets")), ","),
            job_facet_names=F.array_join(F.sort_array(F.map_keys("job_facets")), ","),
        ),
    )


def _build_all_events(platform: Platform, path: str) -> DataFrame:
    """Return stored and converted events tagged with their `source`, reusing completed conversions under `path`."""
    converters = {
        "event_inbox": platform.inbox_events,
        "scheduler_log": platform.scheduler_events,
        "task_instances": platform.task_events,
        "warehouse_jobs": platform.warehouse_events,
        "build_artifacts": platform.build_events,
        "validation_results": platform.validation_events,
        "command_log": platform.execution_events,
    }

    def convert_source(source: str) -> None:
        if not files.is_write_complete(platform.spark, f"{path}/source={source}"):
            files.replace_table(
                conform_to_schema(converters[source](), "run_events"),
                f"{path}/source={source}",
            )

    run_concurrently(
        platform.spark, [partial(convert_source, source) for source in converters]
    )
    converted = files.read_table_or_empty(
        platform.spark, path, _EVENTS_WITH_SOURCE_SCHEMA
    )
    return converted.unionByName(
        _tag_with_source("run_events", platform.table("run_events"))
    )
