"""Basic views of the event table, and event-level (rather than run-level) checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.canonical_json import canonical_json
from lineloom.functions.columns import alias_columns, null_if_empty, make_struct
from lineloom.functions.facets import FACETS_TYPE
from lineloom.functions.times import format_iso_timestamp
from lineloom.operators.ordered import (
    get_latest_per_key,
    running_sum,
    with_previous_row,
    with_running_aggregates,
)

JOB = ("job_namespace", "job_name")
DATASET_KEY = ("namespace", "name")
ROLES = ("input", "output")

# Deduplication key: rows that match on these columns are the same event, sent or derived more than once.
EVENT_KEY = ("run_id", "event_type", "event_time")

# Sort keys for events and dataset entries, earliest first. 'input' sorts before 'output'.
EVENT_ORDER = ("event_time", "event_id")
ENTRY_ORDER = (*EVENT_ORDER, "role", "position")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def explode_dataset_entries(
    events: DataFrame,
    roles: Sequence[str] = ROLES,
    facets: bool = False,
    role_facets: bool = False,
) -> DataFrame:
    """Explode inputs and outputs into one row per named dataset entry, keeping the other event columns.

    Adds `role`, `position`, `namespace` and `name`, and optionally the `facets` and `role_facets`
    maps. The maps account for most of the table's size, so they are read only when requested.
    """

    def build_role_entries(role: str) -> Column:
        fields = {"namespace": "namespace", "name": "name"}
        if facets:
            fields["facets"] = "facets"
        if role_facets:
            fields["role_facets"] = f"{role}_facets"
        columns = alias_columns(
            **{alias: f"{role}s.{field}" for alias, field in fields.items()}
        )
        return make_struct(role=F.lit(role), _entries=F.arrays_zip(*columns))

    event_columns = [
        column for column in events.columns if column not in ("inputs", "outputs")
    ]
    return (
        events.select(
            *event_columns, F.inline(F.array(*map(build_role_entries, roles)))
        )
        .select(
            *event_columns, "role", F.posexplode("_entries").alias("position", "_entry")
        )
        .select(*event_columns, "role", "position", "_entry.*")
        .dropna(subset=DATASET_KEY)
    )


def get_latest_reports(entries: DataFrame, report: Column) -> DataFrame:
    """Return the latest non-null facet JSON per run and dataset as `report`, with its event time."""
    reports = entries.select(
        "run_id", *DATASET_KEY, *ENTRY_ORDER, report.alias("report")
    )
    return get_latest_per_key(
        reports.dropna(subset="report"), ["run_id", *DATASET_KEY], ENTRY_ORDER
    )


def filter_by_job_prefix(events: DataFrame, prefix: str) -> DataFrame:
    """Return events whose job name starts with `prefix`, numbered in arrival order as `seq`."""
    matching_events = events.filter(F.col("job_name").startswith(prefix))
    return with_running_aggregates(
        matching_events, [], ["event_id"], seq=running_sum(F.lit(1))
    )


def summarize_event_ordering(events: DataFrame) -> DataFrame:
    """Count duplicate event times and out-of-order consecutive arrivals per job."""
    event_times = events.select(*JOB, "event_id", "event_time")
    is_out_of_order = F.col("event_time") < F.col("previous.event_time")
    return (
        with_previous_row(event_times, JOB, ["event_id"], ["event_time"])
        .groupBy(*JOB)
        .agg(
            *alias_columns(
                events=F.count("*"),
                repeated_times=F.count("*") - F.count_distinct("event_time"),
                backward_steps=F.count_if(is_out_of_order),
            )
        )
        .withColumn("in_order", F.col("repeated_times") + F.col("backward_steps") == 0)
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Keep the latest full event row per run and event type, with the number of rows `dropped`."""
    latest_event = F.max_by(F.struct(*events.columns), F.struct(*EVENT_ORDER))
    return (
        events.groupBy("run_id", F.coalesce("event_type", F.lit("OTHER")))
        .agg(*alias_columns(_kept=latest_event, dropped=F.count("*") - 1))
        .select("_kept.*", "dropped")
    )


def producers(events: DataFrame) -> DataFrame:
    """Return the integration, release and activity metrics for each producer URI."""

    def extract_segment_after(marker: str) -> Column:
        return null_if_empty(F.regexp_extract("producer", f"/{marker}/([^/]*)", 1))

    metrics = {
        "events": F.count("*"),
        "runs": F.count_distinct("run_id"),
        "jobs": F.count_distinct(*JOB),
        "first_seen": F.min("event_time"),
        "last_seen": F.max("event_time"),
    }
    producer_columns = alias_columns(
        integration=extract_segment_after("integration"),
        release=extract_segment_after("tree"),
    )
    return (
        events.groupBy("producer")
        .agg(*alias_columns(**metrics))
        .select("producer", *producer_columns, *metrics)
    )


def summarize_source_activity(events: DataFrame) -> DataFrame:
    """Count mentions (exact) and distinct datasets, jobs and runs (approximate) per dataset namespace and day."""

    def approx_count_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return (
        explode_dataset_entries(events)
        .groupBy("namespace", F.to_date("event_time").alias("day"))
        .agg(
            *alias_columns(
                mentions=F.count("*"),
                datasets=approx_count_distinct("name"),
                jobs=approx_count_distinct(*JOB),
                runs=approx_count_distinct("run_id"),
            )
        )
    )


def event_json() -> Column:
    """Serialize an event row as single-line JSON, with facets embedded, keys sorted and nulls dropped."""

    def cast_entries(role: str) -> Column:
        schema = f"array<struct<namespace:string,name:string,facets:{FACETS_TYPE},{role}Facets:{FACETS_TYPE}>>"
        return F.col(f"{role}s").cast(schema)

    return canonical_json(
        make_struct(
            eventType="event_type",
            eventTime=format_iso_timestamp("event_time"),
            run=make_struct(runId="run_id", facets="run_facets"),
            job=make_struct(
                namespace="job_namespace", name="job_name", facets="job_facets"
            ),
            inputs=cast_entries("input"),
            outputs=cast_entries("output"),
            producer="producer",
            schemaURL="schema_url",
        )
    )
