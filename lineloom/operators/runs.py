"""Run lifecycle analysis: state, duration, rule violations, parent hierarchy and schedule adherence.

Events can be late, duplicated or out of order, so all aggregations in this module are
order-independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    all_matching_labels,
    first_matching_label,
    alias_columns,
    make_struct,
)
from lineloom.functions.documents import document, json_root, with_parsed_json
from lineloom.functions.facets import END_TYPES_BY_SEVERITY
from lineloom.functions.ids import is_uuid
from lineloom.functions.times import micros_between, seconds_between
from lineloom.operators.events import EVENT_ORDER, JOB
from lineloom.operators.graph import resolve_chain_ends
from lineloom.operators.ordered import (
    get_latest_per_key,
    latest_non_null,
    with_previous_row,
)
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage

STATE_COLUMNS = ("run_id", *JOB, "state", "started_at", "ended_at")


def earliest_event_time(*event_types: str) -> Column:
    """Return an aggregate expression for the earliest `event_time` among the given event types."""
    return F.min(F.when(F.col("event_type").isin(*event_types), F.col("event_time")))


def run_states(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate batch or streaming events to one row per run, computing `extra_aggs` in the same pass.

    A run's job is taken from the first event received. Its state is the most severe terminal
    event type, because engines may report COMPLETE after a FAIL.
    """
    end_times = {
        event_type: F.col(f"_first_{event_type}")
        for event_type in END_TYPES_BY_SEVERITY
    }
    aggregated = events.groupBy("run_id").agg(
        *alias_columns(
            _job=F.min_by(F.struct(*JOB), "event_id"),
            started_at=earliest_event_time("START"),
            events=F.count("*"),
            **{
                f"_first_{event_type}": earliest_event_time(event_type)
                for event_type in end_times
            },
            **extra_aggs,
        )
    )
    state = first_matching_label(
        [
            (event_type, end_time.isNotNull())
            for event_type, end_time in end_times.items()
        ],
        "RUNNING",
    )
    ended_at = F.coalesce(*end_times.values())
    return aggregated.select(
        "run_id",
        "_job.*",
        *alias_columns(
            state=state,
            started_at="started_at",
            ended_at=ended_at,
            duration_seconds=seconds_between("started_at", ended_at),
        ),
        "events",
        *extra_aggs,
    )


def violations(events: DataFrame) -> DataFrame:
    """Return each run's violations of the rule of one start followed by one end, ignoring duplicate events."""
    is_start = F.col("event_type") == "START"
    is_end = F.col("event_type").isin(*END_TYPES_BY_SEVERITY)
    end_type = F.when(is_end, F.col("event_type"))
    runs = (
        events.select("run_id", "event_type", "event_time")
        .distinct()
        .groupBy("run_id")
        .agg(
            *alias_columns(
                starts=F.count_if(is_start),
                ends=F.count_if(is_end),
                ends_differ=F.min(end_type) != F.max(end_type),
                ends_early=earliest_event_time(*END_TYPES_BY_SEVERITY)
                < earliest_event_time("START"),
            )
        )
    )
    violation_labels = all_matching_labels(
        {
            "no_start": F.col("starts") == 0,
            "many_starts": F.col("starts") > 1,
            "no_end": F.col("ends") == 0,
            "many_ends": F.col("ends") > 1,
            "conflicting_ends": F.col("ends_differ"),
            "end_before_start": F.col("ends_early"),
        }
    )
    return runs.select(
        "run_id", F.explode(violation_labels).alias("violation"), "starts", "ends"
    )


def compute_job_statistics(runs: DataFrame) -> DataFrame:
    """Compute per-job run counts by state, failure rate, and mean and max duration from `run_states` output."""
    duration_micros = micros_between("started_at", "ended_at")
    duration_micros = F.when(duration_micros >= 0, duration_micros)
    total_micros = F.sum(duration_micros.cast("decimal(20,0)")).cast("double")
    state = F.col("state")
    return runs.groupBy(*JOB).agg(
        *alias_columns(
            runs=F.count("*"),
            completed=F.count_if(state == "COMPLETE"),
            failed=F.count_if(state == "FAIL"),
            aborted=F.count_if(state == "ABORT"),
            running=F.count_if(state == "RUNNING"),
            failure_rate=F.try_divide(
                F.count_if(state == "FAIL"), F.count_if(state != "RUNNING")
            ),
            mean_seconds=F.try_divide(total_micros, F.count(duration_micros)) / 1e6,
            max_seconds=F.max(duration_micros) / 1e6,
        )
    )


def compute_duration_quantiles(
    runs: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute per-job approximate p50, p90 and p99 durations of successful runs from `run_states` output."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], int(1 / relative_error)
    )
    return (
        runs.filter((F.col("state") == "COMPLETE") & (F.col("duration_seconds") >= 0))
        .groupBy(*JOB)
        .agg(
            F.count("*").alias("runs"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def find_failing_jobs(runs: DataFrame) -> DataFrame:
    """Return the jobs in `run_states` output whose latest finished run failed, with its `failed_run_id`."""
    finished_runs = runs.select(*JOB, "run_id", "state", "ended_at").dropna(
        subset="ended_at"
    )
    latest_runs = get_latest_per_key(finished_runs, JOB, ["ended_at", "run_id"])
    return latest_runs.filter(F.col("state") == "FAIL").select(
        *JOB, *alias_columns(failed_run_id="run_id")
    )


def _latest_parent_facet() -> Column:
    facets = F.col("run_facets")
    return latest_non_null(
        F.coalesce(facets["parent"], facets["parentRun"]), EVENT_ORDER
    )


def get_parent_links(events: DataFrame) -> DataFrame:
    """Return child-to-parent run links with both states. A run is an orphan if its parent has no events."""
    parent = document("parent")
    runs = with_parsed_json(
        run_states(events, facet=_latest_parent_facet()), parent="facet"
    )
    runs = stage(
        runs.select(
            "run_id",
            "job_namespace",
            "state",
            *alias_columns(
                parent_run_id=parent["run"]["runId"].text,
                parent_namespace=parent["job"]["namespace"].text,
                parent_job_name=parent["job"]["name"].text,
            ),
        )
    )
    parents = runs.select(*alias_columns(parent_run_id="run_id", parent_state="state"))
    return skew_aware_lookup_join(
        runs.dropna(subset="parent_run_id"), parents, ["parent_run_id"], "left"
    ).select(
        "run_id",
        "parent_run_id",
        "parent_namespace",
        "parent_job_name",
        *alias_columns(
            parent_is_uuid=is_uuid("parent_run_id"), orphan=F.isnull("parent_state")
        ),
        "state",
        "parent_state",
        F.coalesce("parent_namespace", "job_namespace").alias("effective_namespace"),
    )


def find_root_runs(events: DataFrame) -> DataFrame:
    """Return each run's root run and depth, or the outcome 'cycle' if its parent chain has no root."""
    parent_id = json_root(_latest_parent_facet())["run"]["runId"].text
    links = events.groupBy(F.col("run_id").alias("node")).agg(parent_id.alias("next"))
    return resolve_chain_ends(links).select(
        *alias_columns(
            run_id="node", outcome="outcome", root_run_id="end", depth="hops"
        )
    )


def summarize_run_hierarchies(events: DataFrame) -> DataFrame:
    """Summarize each hierarchy that has child runs: root job, size, failure count and time span.

    A hierarchy is finished once all its runs have ended. An external root has no events, so its job is null.
    """
    state = F.col("state")
    root_job = {
        column: F.max(F.when(F.col("depth") == 0, F.col(column))) for column in JOB
    }
    agg_exprs = alias_columns(
        is_external=F.bool_or(F.col("outcome") == "external"),
        **root_job,
        runs=F.count("*"),
        failed=F.count_if(state == "FAIL"),
        running=F.count_if(state == "RUNNING"),
        levels=F.max("depth"),
        started_at=F.min("started_at"),
        finished_at=F.when(F.count_if(state == "RUNNING") == 0, F.max("ended_at")),
    )
    runs_with_root = (
        find_root_runs(events)
        .dropna(subset="root_run_id")
        .join(run_states(events), "run_id")
    )
    return (
        runs_with_root.groupBy("root_run_id")
        .agg(*agg_exprs)
        .filter(F.col("levels") > 0)
    )


def compute_schedule_adherence(events: DataFrame) -> DataFrame:
    """Compute each scheduled run's start lag and the gap or overlap with the job's next nominal interval."""
    facet_json = F.col("run_facets")["nominalTime"]
    reported_schedule = F.when(
        facet_json.isNotNull(), make_struct(job=F.struct(*JOB), text=facet_json)
    )
    runs = events.groupBy("run_id").agg(
        *alias_columns(
            reported=latest_non_null(reported_schedule, EVENT_ORDER),
            started_at=earliest_event_time("START"),
        )
    )
    nominal_time = document("nominal")
    scheduled_runs = stage(
        with_parsed_json(runs.dropna(subset="reported"), nominal="reported.text")
        .select(
            "run_id",
            "reported.job.*",
            "started_at",
            *alias_columns(
                nominal_start=nominal_time["nominalStartTime"].time,
                nominal_end=nominal_time["nominalEndTime"].time,
            ),
        )
        .dropna(subset="nominal_start")
    )
    newest_first = [F.desc("nominal_start"), F.desc("run_id")]
    gap = seconds_between("nominal_end", "previous.nominal_start")
    continuity = first_matching_label(
        [("gap", gap > 0), ("overlap", gap < 0), ("contiguous", gap == 0)]
    )
    return with_previous_row(
        scheduled_runs, JOB, newest_first, ["nominal_start"]
    ).select(
        "run_id",
        *JOB,
        "nominal_start",
        "nominal_end",
        *alias_columns(
            lag_seconds=seconds_between("nominal_start", "started_at"),
            gap_seconds=gap,
            continuity=continuity,
        ),
    )
