"""Event deduplication across sources and loads, merging versions without losing metadata.

An event id is `settled` if it was assigned by the backend on storage or by an earlier merge.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import (
    alias_columns,
    non_null_array,
    make_struct,
    union_all,
)
from lineloom.operators.events import DATASET_KEY, EVENT_KEY, JOB, ROLES
from lineloom.operators.ordered import (
    latest_non_null,
    running_sum,
    with_running_aggregates,
)
from lineloom.operators.skew import transform_with_hot_key_split, skew_aware_lookup_join
from lineloom.session import stage_as_table

# Trust levels, highest first: stored by the backend, sent but not stored, and derived from raw metadata.
STORED, SENT, DERIVED = range(3)

# Ids of added events start here, reserving lower ids for events that are stored later.
FIRST_ADDED_ID = 1 << 62

_HEADER_COLUMNS = ("event_id", "received_at", *JOB, "producer", "schema_url", "source")

# Target number of versions sorted per task; lower when they are exploded. Events compress so well that
# partitions sized by shuffle bytes would not fit in memory.
_WHOLE_EVENTS_PER_TASK = 50_000
_EXPLODED_EVENTS_PER_TASK = 10_000


def merge_duplicate_events(versions: DataFrame, last_id: int = 0) -> DataFrame:
    """Deduplicate events by run, type and time, keeping every facet key and dataset from all versions.

    A derived event is merged into the first sent event with the same run and type, if any, regardless
    of event time. For conflicting facet values, sent takes precedence over derived, then the latest
    arrival wins. The header comes from the most trusted version, with ties going to the earliest arrival.
    Settled ids are preserved; other events get ids in arrival order, above those and `last_id`.

    Versions are matched on a narrow projection, then full rows are shuffled once to range-partition
    them by time. Only duplicates are shuffled again and exploded. Each output partition holds one time
    range, so the result can be written by day without another shuffle.
    """
    plan = _build_merge_plan(versions, last_id)
    with_plan = _attach_merge_plan(versions.dropna(subset=EVENT_KEY), plan)
    event_id = (
        F.when(F.col("settled"), F.col("event_id"))
        .otherwise(F.col("added_id"))
        .alias("event_id")
    )

    # A previously merged version wins ties if sent (it is more complete) and loses them if derived (it is older).
    is_sent = F.col("trust") != DERIVED
    arrival_order = ("received_at", F.when(is_sent, F.col("event_id")))
    remapped_time = F.when(~is_sent, F.col("sent_time"))
    ranked = with_plan.select(
        "run_id",
        "event_type",
        *facets.METADATA_COLUMNS,
        *alias_columns(
            event_time=F.coalesce(remapped_time, "event_time"),
            header=F.struct(event_id, *_HEADER_COLUMNS[1:]),
            precedence=F.struct(_version_precedence(), "source", *JOB),
            rank=F.struct(
                is_sent, *arrival_order, F.col("is_merged") == is_sent, "source"
            ),
            collides=F.isnotnull(remapped_time) | (F.zeroifnull("versions") > 1),
        ),
    )
    unique_events = ranked.filter("NOT collides").select(
        *EVENT_KEY, "header", *facets.METADATA_COLUMNS
    )
    key_counts = plan.filter("versions > 1").select(*EVENT_KEY, "_rows")
    duplicate_count = key_counts.agg(F.sum("_rows")).first()[0] or 0

    def merge_versions(df: DataFrame, hot: bool) -> DataFrame:
        return _merge_duplicate_versions(
            df
            if hot
            else _repartition_by_time_range(
                df, duplicate_count / _EXPLODED_EVENTS_PER_TASK
            )
        )

    merged_events = transform_with_hot_key_split(
        ranked.filter("collides"), EVENT_KEY, merge_versions, key_counts
    )
    metadata = facets.event_metadata(*facets.METADATA_COLUMNS)
    return unique_events.unionByName(merged_events).select(
        *EVENT_KEY, "header.*", *metadata
    )


def to_event_versions(
    events: DataFrame, trust: Column, is_merged: bool = False
) -> DataFrame:
    """Prepare events with a `source` for `merge_duplicate_events`. Derived events use event time as arrival time."""
    return events.withColumns(
        {
            "event_type": F.coalesce("event_type", F.lit("OTHER")),
            "received_at": F.coalesce("received_at", "event_time"),
            "trust": trust,
            "is_merged": F.lit(is_merged),
            "settled": F.lit(is_merged) | (trust == STORED),
        }
    )


def _version_precedence() -> Column:
    """Return the version sort key. The first version in this order determines the event's id and arrival time."""
    return make_struct(
        trust="trust",
        received_at="received_at",
        added=~F.col("settled"),
        event_id="event_id",
    )


def _build_merge_plan(versions: DataFrame, last_id: int) -> DataFrame:
    """Build plan rows for the keys whose versions need changes, with the affected row count in `_rows`.

    Each row has either the `sent_time` that the key's derived versions are remapped to, or the number
    of `versions` under the key after remapping and, if the event needs a new id, its `added_id`.
    """
    is_sent = F.col("lead.trust") != DERIVED
    join_keys = ["run_id", "event_type"]
    version_keys = versions.select(*EVENT_KEY, _version_precedence().alias("lead"))
    first_sent_time = F.min(F.struct("lead.received_at", "event_time"))[
        "event_time"
    ].alias("sent_time")
    sent = version_keys.filter(is_sent)
    derived = stage_as_table(
        skew_aware_lookup_join(
            version_keys.filter(~is_sent),
            sent.groupBy(*join_keys).agg(first_sent_time),
            join_keys,
            "left",
        )
    )
    remappings = (
        derived.filter(F.isnotnull("sent_time"))
        .groupBy(*EVENT_KEY, "sent_time")
        .agg(F.count("*").alias("_rows"))
    )
    events = stage_as_table(
        union_all(
            [
                sent,
                derived.withColumn("event_time", F.coalesce("sent_time", "event_time")),
            ]
        )
        .groupBy(*EVENT_KEY)
        .agg(*alias_columns(lead=F.min("lead"), versions=F.count("*")))
    )
    changed = union_all(
        [events.filter("NOT lead.added AND versions > 1"), _numbered(events, last_id)]
    )
    return stage_as_table(
        union_all(
            [changed.drop("lead").withColumn("_rows", F.col("versions")), remappings]
        )
    )


def _numbered(events: DataFrame, last_id: int) -> DataFrame:
    """Return the events that have no settled id, assigning each a sequential `added_id`."""
    settled = events.filter("NOT lead.added")
    added = events.filter("lead.added")
    last_id = max(
        last_id, FIRST_ADDED_ID - 1, settled.agg(F.max("lead.event_id")).first()[0] or 0
    )
    arrival_order = [
        "lead.received_at",
        "lead.event_id",
        F.col("event_type") != "START",
        *EVENT_KEY,
    ]
    numbered = with_running_aggregates(
        added, [], arrival_order, added_id=running_sum(F.lit(1))
    )
    return numbered.withColumn("added_id", F.col("added_id") + last_id)


def _attach_merge_plan(versions: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the merge plan columns to each version by event key.

    A join would hash-partition the versions, so the plan is unioned with them and range-partitioned
    by time instead. Only hot keys, which are too large for one task, use a join.
    """
    plan_columns = ("sent_time", "versions", "added_id")
    num_partitions = versions.count() / _WHOLE_EVENTS_PER_TASK

    def attach_plan(df: DataFrame, hot: bool) -> DataFrame:
        if hot:
            plan_by_key = plan.groupBy(*EVENT_KEY).agg(
                *[F.max(name).alias(name) for name in plan_columns]
            )
            return skew_aware_lookup_join(df, plan_by_key, EVENT_KEY, "left")
        combined = _repartition_by_time_range(
            union_all([df, plan.drop("_rows")]), num_partitions
        )
        with_plan = combined.withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*EVENT_KEY))
                for name in plan_columns
            }
        )
        # The unique and duplicate branches reuse the shuffle only if both read every column, including this one.
        return with_plan.filter(F.isnotnull("is_merged"))

    return transform_with_hot_key_split(
        versions, EVENT_KEY, attach_plan, plan.select(*EVENT_KEY, "_rows")
    )


def _repartition_by_time_range(df: DataFrame, num_partitions: float) -> DataFrame:
    """Range-partition by time, with at least one partition per core. A timestamp may span partitions; a key never does."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(cores, math.ceil(num_partitions)), "event_time", "run_id", "event_type"
    )


def _merge_duplicate_versions(duplicates: DataFrame) -> DataFrame:
    """Merge versions per facet, so partial aggregation reduces any number of duplicates before the shuffle."""

    def build_owner(
        role: str, own_facets: Column, entry: Column | None = None
    ) -> Column:
        key_columns = {
            field: F.lit("") if entry is None else entry[field] for field in DATASET_KEY
        }
        role_facets = facets.facet_map() if entry is None else entry[f"{role}_facets"]
        return make_struct(
            role=F.lit(role), **key_columns, maps=F.array(own_facets, role_facets)
        )

    def build_dataset_owners(role: str) -> Column:
        return F.transform(
            F.array_compact(f"{role}s"),
            lambda entry: build_owner(role, entry["facets"], entry),
        )

    def collect_facet_map(map_index: int) -> Column:
        entry = F.when(
            (F.col("map") == map_index) & F.isnotnull("key"), F.struct("key", "text")
        )
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    def get_facets(role: str) -> Column:
        return F.first(
            F.when(F.col("role") == role, F.col("entry.facets")), ignorenulls=True
        ).alias(f"{role}_facets")

    run_and_job = F.array(
        *[build_owner(role, F.col(f"{role}_facets")) for role in ("run", "job")]
    )
    owner_key = [*EVENT_KEY, "role", *DATASET_KEY]
    # A run's second map is empty, which gives each version exactly one row to carry its header.
    lead = F.when(
        (F.col("role") == "run") & (F.col("map") == 1), F.struct("precedence", "header")
    ).alias("lead")
    entry = make_struct(
        namespace="namespace",
        name="name",
        facets=collect_facet_map(0),
        role_facets=collect_facet_map(1),
    )
    exploded_owners = F.inline(
        F.flatten(non_null_array(run_and_job, *map(build_dataset_owners, ROLES)))
    )
    return (
        duplicates.select(*EVENT_KEY, "rank", "precedence", "header", exploded_owners)
        .select(
            *owner_key,
            "rank",
            "precedence",
            "header",
            F.posexplode("maps").alias("map", "entries"),
        )
        .select(
            *owner_key,
            "rank",
            lead,
            "map",
            F.explode_outer("entries").alias("key", "text"),
        )
        .groupBy(*owner_key, "map", "key")
        .agg(
            *alias_columns(
                text=latest_non_null("text", ["rank", "text"]), lead=F.min("lead")
            )
        )
        .groupBy(*owner_key)
        .agg(*alias_columns(entry=entry, lead=F.min("lead")))
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("lead")["header"].alias("header"),
            get_facets("run"),
            get_facets("job"),
            *facets.collect_datasets("role", "entry"),
        )
    )
