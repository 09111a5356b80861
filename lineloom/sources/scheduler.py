"""Convert an orchestrator's event log to run events for its runs and step attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import (
    first_matching_label,
    alias_columns,
    null_if_empty,
    translate,
)
from lineloom.functions.ids import is_uuid, stable_uuid
from lineloom.functions.times import epoch_to_timestamp
from lineloom.operators.ordered import (
    running_max,
    with_previous_row,
    with_running_aggregates,
)
from lineloom.operators.skew import transform_with_hot_key_split, skew_aware_lookup_join

# Map the relevant log record types to run event types.
RUN_EVENT_TYPE_MAP = {
    "RUN_START": "START",
    "RUN_SUCCESS": "COMPLETE",
    "RUN_FAILURE": "FAIL",
    "RUN_CANCELED": "ABORT",
}
STEP_EVENT_TYPE_MAP = {
    "STEP_START": "START",
    "STEP_SUCCESS": "COMPLETE",
    "STEP_FAILURE": "FAIL",
}

RECORD_COLUMNS = (
    "storage_id",
    "run_id",
    "job_name",
    "step_key",
    "event_type",
    "logged_at",
    "repository_name",
)


def _is_step() -> Column:
    return F.col("event_type").isin(*STEP_EVENT_TYPE_MAP)


def _validate_records(log: DataFrame) -> DataFrame:
    reason = first_matching_label(
        [
            ("run_id_is_no_uuid", ~is_uuid("run_id")),
            ("no_job_name", F.isnull("job_name")),
            ("no_step_key", _is_step() & F.isnull("step_key")),
        ]
    )
    return log.filter(
        F.col("event_type").isin(*RUN_EVENT_TYPE_MAP, *STEP_EVENT_TYPE_MAP)
    ).withColumn("reason", reason)


def get_valid_records(log: DataFrame) -> DataFrame:
    """Return valid run and step records. Only step records keep a `step_key`."""
    records = _validate_records(log).filter(F.isnull("reason")).select(*RECORD_COLUMNS)
    return records.withColumn("step_key", F.when(_is_step(), F.col("step_key")))


def bad_records(log: DataFrame) -> DataFrame:
    """Return run and step records that cannot be converted to events, with the rejection `reason`."""
    return _validate_records(log).dropna(subset="reason")


def with_attempts(records: DataFrame) -> DataFrame:
    """Add `opened_by` to step records: the storage ID of the first record in the same attempt.

    An attempt ends when the step succeeds or fails, or at any run-level record of the same run.
    """
    run_keys = ["run_id"]
    step_keys = ["run_id", "step_key"]
    order_by = ["storage_id"]
    storage_id = F.col("storage_id")
    previous = F.col("previous")
    is_same_attempt = previous["event_type"].eqNullSafe("STEP_START") & previous[
        "phase"
    ].eqNullSafe(F.col("phase"))

    def assign_attempts(df: DataFrame, hot: bool) -> DataFrame:
        df = with_running_aggregates(
            df,
            run_keys,
            order_by,
            hot,
            phase=running_max(F.when(~_is_step(), storage_id)),
        )
        df = with_previous_row(df, step_keys, order_by, ["event_type", "phase"], hot)
        attempt_start_id = F.when(_is_step() & ~is_same_attempt, storage_id)
        return with_running_aggregates(
            df, step_keys, order_by, hot, opened_by=running_max(attempt_start_id)
        )

    return transform_with_hot_key_split(records, run_keys, assign_attempts).select(
        *records.columns, "opened_by"
    )


def as_events(attempts: DataFrame, default_namespace: str = "default") -> DataFrame:
    """Convert each `with_attempts` record to a run event. A step's parent is the run it belongs to."""
    event_records = attempts.select(
        "storage_id",
        "opened_by",
        *alias_columns(
            event_type=translate(
                "event_type", RUN_EVENT_TYPE_MAP | STEP_EVENT_TYPE_MAP
            ),
            event_time=epoch_to_timestamp("logged_at"),
            job_namespace=F.coalesce(
                null_if_empty("repository_name"), F.lit(default_namespace)
            ),
            job_name=F.concat_ws(".", "job_name", "step_key"),
            run_id=F.when(
                _is_step(), stable_uuid("step", "run_id", "opened_by")
            ).otherwise(F.col("run_id")),
            parent_run_id=F.when(_is_step(), F.col("run_id")),
            parent_job_name="job_name",
        ),
    )
    parent_facet = facets.parent("parent_run_id", "job_namespace", "parent_job_name")
    event_columns = facets.event_columns(
        "scheduler-log", run_facets=facets.facet_map({"parent": parent_facet})
    )
    return event_records.select(
        "storage_id", *event_columns, "parent_run_id", "opened_by"
    )


def unfinished_records(attempts: DataFrame) -> DataFrame:
    """Return the state for the next batch: the last record of each open run and the first of each open step attempt.

    Prepending these to later records yields the same attempts as processing the full log.
    """
    record = F.struct(*RECORD_COLUMNS)
    open_runs = (
        attempts.groupBy("run_id")
        .agg(
            *alias_columns(
                last=F.max(record),
                phase=F.max(F.when(~_is_step(), F.col("storage_id"))),
            )
        )
        .filter(F.col("last.event_type").isin("RUN_START", *STEP_EVENT_TYPE_MAP))
    )
    unfinished_attempts = (
        attempts.filter(_is_step())
        .groupBy("run_id", "opened_by")
        .agg(
            *alias_columns(
                first=F.min(record),
                ended=F.bool_or(F.col("event_type") != "STEP_START"),
            )
        )
        .filter(~F.col("ended"))
    )
    open_attempts = skew_aware_lookup_join(
        unfinished_attempts, open_runs, ["run_id"]
    ).filter(F.isnull("phase") | (F.col("opened_by") > F.col("phase")))
    return (
        open_runs.select("last.*")
        .unionByName(open_attempts.select("first.*"))
        .distinct()
    )


def summarize_open_runs(unfinished: DataFrame) -> DataFrame:
    """Aggregate `unfinished_records` output into one row per open run, listing its open steps."""
    open_steps = F.collect_set(
        F.when(F.col("event_type") == "STEP_START", F.col("step_key"))
    )
    return unfinished.groupBy("run_id").agg(
        *alias_columns(
            job_name=F.max_by("job_name", "storage_id"),
            last_storage_id=F.max("storage_id"),
            open_step_count=F.size(open_steps),
            open_steps=F.array_join(F.sort_array(open_steps), ","),
        )
    )
