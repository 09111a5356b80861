"""Dataset history: schemas, lifecycle, renames, versions, write volume and health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    first_matching_label,
    alias_columns,
    non_null_array,
    make_struct,
    translate,
    with_computed_columns,
)
from lineloom.functions.documents import document, json_root, with_parsed_json
from lineloom.functions.times import micros_between
from lineloom.operators.events import (
    DATASET_KEY,
    ENTRY_ORDER,
    EVENT_ORDER,
    JOB,
    explode_dataset_entries,
    get_latest_reports,
)
from lineloom.operators.facet_specs import LIFECYCLE_CHANGES, get_facet_spec
from lineloom.operators.facet_views import build_facet_view
from lineloom.operators.graph import resolve_chain_ends
from lineloom.operators.lineage import get_run_datasets
from lineloom.operators.ordered import (
    get_latest_per_key,
    running_max,
    running_min,
    running_sum,
    with_previous_row,
    with_running_aggregates,
)
from lineloom.operators.quality_reports import checks
from lineloom.operators.runs import run_states
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage

OLD_DATASET_KEY = ("old_namespace", "old_name")

# Dataset state after each lifecycle change. Any other change leaves the dataset live.
STATE_BY_CHANGE = {
    "DROP": "dropped",
    "TRUNCATE": "truncated",
    "RENAMED_AWAY": "renamed",
}


def current_fields(events: DataFrame) -> DataFrame:
    """Return the columns in each dataset's latest schema, with a 1-based `ordinal`."""
    schemas = build_facet_view(events, get_facet_spec("dataset", "schema")).rows
    return (
        schemas.select(*DATASET_KEY, F.posexplode("fields").alias("position", "field"))
        .select(
            *DATASET_KEY,
            *alias_columns(
                ordinal=F.col("position") + 1,
                field_name="field.name",
                field_type="field.type",
                description="field.description",
            ),
        )
        .dropna(subset="field_name")
    )


def lifecycle_changes(events: DataFrame) -> DataFrame:
    """Return every lifecycle `change` reported for an output, with the previous dataset key for renames."""
    facet_json = F.col("facets")["lifecycleStateChange"]
    entries = explode_dataset_entries(events, ["output"], facets=True).filter(
        facet_json.isNotNull()
    )
    fields = get_facet_spec("dataset", "lifecycleStateChange").columns(
        document("facet")
    )
    return (
        with_parsed_json(entries, facet=facet_json)
        .select(*DATASET_KEY, *ENTRY_ORDER, "run_id", *fields)
        .filter(F.col("change").isin(*LIFECYCLE_CHANGES))
    )


def _is_rename() -> Column:
    return (
        (F.col("change") == "RENAME")
        & F.isnotnull("old_namespace")
        & F.isnotnull("old_name")
    )


def current_states(events: DataFrame) -> DataFrame:
    """Classify each dataset as live, truncated, dropped or renamed based on its latest lifecycle change."""
    key_changed = _is_rename() & (
        F.struct(*OLD_DATASET_KEY)
        != make_struct(old_namespace="namespace", old_name="name")
    )
    transitions = non_null_array(
        F.struct(*DATASET_KEY, "change"),
        F.when(
            key_changed,
            make_struct(
                namespace="old_namespace", name="old_name", change=F.lit("RENAMED_AWAY")
            ),
        ),
    )
    changes = lifecycle_changes(events).select(
        F.inline(transitions), *ENTRY_ORDER, "run_id"
    )
    return get_latest_per_key(changes, DATASET_KEY, ENTRY_ORDER).select(
        *DATASET_KEY,
        *alias_columns(
            state=F.coalesce(translate("change", STATE_BY_CHANGE), F.lit("live")),
            last_change="change",
            changed_at="event_time",
        ),
        "run_id",
    )


def current_names(events: DataFrame) -> DataFrame:
    """Resolve each former table name to the table's current name.

    Names can be reused, so a rename chains only to the first subsequent rename of its target name.
    """
    renames = stage(
        lifecycle_changes(events)
        .filter(_is_rename())
        .select(
            F.struct(*EVENT_ORDER, "position", *DATASET_KEY).alias("rename"),
            *OLD_DATASET_KEY,
        )
    )
    # Each rename emits a row for its target name and one for its source name. Scanning a name's history
    # newest first, the last source row seen before a target row is the next rename in the chain.
    endpoints = F.array(
        make_struct(
            namespace="rename.namespace", name="rename.name", leaves=F.lit(False)
        ),
        make_struct(namespace="old_namespace", name="old_name", leaves=F.lit(True)),
    )
    histories = with_running_aggregates(
        renames.select("rename", F.inline(endpoints)),
        DATASET_KEY,
        [F.desc("rename"), "leaves"],
        next=running_min(F.when(F.col("leaves"), F.col("rename"))),
    )
    chain_ends = resolve_chain_ends(
        histories.filter(~F.col("leaves")).select(*alias_columns(node="rename"), "next")
    )
    latest_renames = renames.groupBy(*OLD_DATASET_KEY).agg(
        F.max("rename").alias("node")
    )
    return latest_renames.join(chain_ends, "node").select(
        *OLD_DATASET_KEY,
        *alias_columns(
            current_namespace="end.namespace",
            current_name="end.name",
            hops=F.col("hops") + 1,
            renamed_at="end.event_time",
        ),
    )


def version_timeline(events: DataFrame) -> DataFrame:
    """Build a timeline of each version's first write and each run's first read of it.

    Every row has the running count of versions `written` and the `latest_version` among them.
    """
    facet_json = F.col("facets")["version"]
    entries = explode_dataset_entries(events, facets=True).filter(
        facet_json.isNotNull()
    )
    is_read = F.col("role") == "input"
    first_accesses = stage(
        with_computed_columns(
            entries, version=json_root(facet_json)["datasetVersion"].text
        )
        .dropna(subset="version")
        .groupBy(
            *DATASET_KEY,
            "version",
            *alias_columns(is_read=is_read, reader=F.when(is_read, F.col("run_id"))),
        )
        .agg(F.min(F.struct(*EVENT_ORDER, "run_id")).alias("first"))
        .select(*DATASET_KEY, "version", "is_read", "first.*")
    )
    is_write = ~F.col("is_read")
    timeline = with_running_aggregates(
        first_accesses,
        DATASET_KEY,
        ["event_time", "is_read", "event_id", "version"],
        written=running_sum(is_write.cast("int")),
        last_write=running_max(F.when(is_write, F.struct(*EVENT_ORDER, "version"))),
    )
    return timeline.withColumn("latest_version", F.col("last_write.version")).drop(
        "last_write"
    )


def version_history(events: DataFrame) -> DataFrame:
    """Return each written dataset version, numbered from 1, with its first writer and reader run count."""

    def write_value(column: str) -> Column:
        return F.max(F.when(~F.col("is_read"), F.col(column)))

    aggregates = alias_columns(
        version_number=write_value("written"),
        written_at=write_value("event_time"),
        written_by=write_value("run_id"),
        reader_runs=F.count_if("is_read"),
    )
    versions = version_timeline(events).groupBy(
        *DATASET_KEY, F.col("version").alias("dataset_version")
    )
    return versions.agg(*aggregates).dropna(subset="version_number")


def version_reads(events: DataFrame) -> DataFrame:
    """Count how many newer versions of a dataset had been written when each run read it."""
    timeline = stage(version_timeline(events))
    version_key = [*DATASET_KEY, "version"]
    writes = timeline.filter(~F.col("is_read")).select(
        *version_key, F.col("written").alias("number")
    )
    version_lag = F.col("written") - F.col("number")
    version_lag = F.when(version_lag >= 0, version_lag)
    return skew_aware_lookup_join(
        timeline.filter("is_read"), writes, version_key, "left"
    ).select(
        "run_id",
        *DATASET_KEY,
        *alias_columns(read_version="version", read_at="event_time"),
        "latest_version",
        *alias_columns(versions_behind=version_lag, stale=version_lag > 0),
    )


def _schema_observations(events: DataFrame) -> DataFrame:
    """Return the schema `fields` as sorted (name, type) pairs for each event and output dataset."""

    def parse_schema(entry: Column) -> Column:
        fields = json_root(entry["facets"]["schema"])["fields"].read(
            "array<struct<name:string,type:string>>"
        )
        first_type_by_name = F.map_from_entries(
            F.reverse(F.filter(fields, lambda field: field["name"].isNotNull()))
        )
        return make_struct(
            dataset=make_struct(namespace=entry["namespace"], name=entry["name"]),
            fields=F.sort_array(F.map_entries(first_type_by_name)),
        )

    outputs = F.arrays_zip(
        *alias_columns(
            namespace="outputs.namespace", name="outputs.name", facets="outputs.facets"
        )
    )
    with_schema = F.filter(
        F.transform(outputs, parse_schema), lambda output: output["fields"].isNotNull()
    )
    last_schema_per_dataset = F.explode(F.map_from_entries(with_schema)).alias(
        "dataset", "fields"
    )
    return (
        events.select(*EVENT_ORDER, last_schema_per_dataset)
        .select("dataset.*", *EVENT_ORDER, "fields")
        .dropna(subset=DATASET_KEY)
    )


def schema_differences(events: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped between consecutive schemas written to each dataset.

    Schemas are wide and rarely change, so only their fingerprints are sorted. The fields are
    joined back only for observations whose fingerprint differs from the previous one.
    """
    fingerprint = F.unhex(F.sha2(F.to_json("fields"), 256))
    observations = stage(
        _schema_observations(events).withColumn("new_schema", fingerprint)
    )
    schemas = observations.select("new_schema", "fields").dropDuplicates(["new_schema"])

    def build_type_lookup(side: str) -> DataFrame:
        types = F.transform_values(
            F.map_from_entries("fields"),
            lambda _, field_type: make_struct(type=field_type),
        )
        return schemas.select(
            F.col("new_schema").alias(f"{side}_schema"), types.alias(side)
        )

    changed = (
        with_previous_row(
            observations.drop("fields"), DATASET_KEY, EVENT_ORDER, ["new_schema"]
        )
        .withColumn("old_schema", F.col("previous.new_schema"))
        .filter(F.col("old_schema") != F.col("new_schema"))
    )
    for side in ("old", "new"):
        changed = skew_aware_lookup_join(
            changed, build_type_lookup(side), [f"{side}_schema"]
        )
    type_pairs = F.map_zip_with(
        "old", "new", lambda _, old, new: make_struct(old=old, new=new)
    )
    old, new = F.col("field.old"), F.col("field.new")
    change = first_matching_label(
        [("added", old.isNull()), ("removed", new.isNull()), ("retyped", old != new)]
    )
    return (
        changed.select(
            *DATASET_KEY,
            *EVENT_ORDER,
            F.explode(type_pairs).alias("field_name", "field"),
        )
        .select(
            *DATASET_KEY,
            "event_id",
            "field_name",
            *alias_columns(
                change=change,
                old_type=old["type"],
                new_type=new["type"],
                changed_at="event_time",
            ),
        )
        .dropna(subset="change")
    )


def write_volume(events: DataFrame) -> DataFrame:
    """Sum the rows and bytes written per dataset and day, using only each run's latest report."""
    entries = explode_dataset_entries(events, ["output"], facets=True, role_facets=True)
    report = F.coalesce(
        F.col("role_facets")["outputStatistics"], F.col("facets")["stats"]
    )
    stats_columns = get_facet_spec("output", "outputStatistics").columns(
        document("facet")
    )
    return (
        with_parsed_json(get_latest_reports(entries, report), facet="report")
        .select(*DATASET_KEY, F.to_date("event_time").alias("day"), *stats_columns)
        .dropna(subset="row_count")
        .groupBy(*DATASET_KEY, "day")
        .agg(
            *alias_columns(
                writes=F.count("*"),
                row_count=F.sum("row_count"),
                size_bytes=F.sum("size_bytes"),
            )
        )
    )


def health_scorecard(events: DataFrame) -> DataFrame:
    """Compute health metrics per dataset. Age is relative to the latest event, not wall-clock time."""
    runs = run_states(events).select("run_id", *JOB, "state", "ended_at")
    is_write = F.col("role") == "output"
    per_job = (
        skew_aware_lookup_join(get_run_datasets(events), runs, ["run_id"])
        .groupBy(*DATASET_KEY, *JOB)
        .agg(
            *alias_columns(
                write_runs=F.count_if(is_write),
                failed_writes=F.count_if(is_write & (F.col("state") == "FAIL")),
                last_written=F.max(
                    F.when(is_write & (F.col("state") == "COMPLETE"), F.col("ended_at"))
                ),
                reads=F.bool_or(~is_write),
            )
        )
    )
    usage = per_job.groupBy(*DATASET_KEY).agg(
        *alias_columns(
            write_runs=F.sum("write_runs"),
            failed_writes=F.sum("failed_writes"),
            last_written=F.max("last_written"),
            reader_jobs=F.count_if("reads"),
        )
    )
    check_counts = (
        checks(events)
        .groupBy(*DATASET_KEY)
        .agg(
            *alias_columns(
                checks=F.count("*"), failed_checks=F.count_if(~F.col("success"))
            )
        )
    )
    latest_event_time = events.agg(F.max("event_time")).scalar()
    return usage.join(check_counts, list(DATASET_KEY), "left").select(
        *DATASET_KEY,
        "write_runs",
        "failed_writes",
        "last_written",
        (micros_between("last_written", latest_event_time) / 3.6e9).alias("age_hours"),
        "reader_jobs",
        *[
            F.coalesce(column, F.lit(0)).alias(column)
            for column in ("checks", "failed_checks")
        ],
    )
