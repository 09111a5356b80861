"""Jobs that report on runs and on the jobs they belong to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.operators import durations, lineage, runs
from lineloom.operators.events import JOB
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.files import replace_table
from lineloom.sources.tables import read_table


@job
def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, start time, end time and duration of every run.

    Reads `run_events`. Returns one row per run, with state RUNNING until a terminal event arrives. The most
    severe terminal event takes precedence, because engines send COMPLETE even after a FAIL.
    """
    return runs.run_states(read_table(spark, data_dir, "run_events"))


@job
def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that did not emit exactly one start event followed by exactly one terminal event.

    Reads `run_events`. Returns one row per run and violated rule. Redelivered events are not violations, so
    the results indicate producer bugs.
    """
    return runs.violations(read_table(spark, data_dir, "run_events"))


@job
def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts, failure rate and durations per job.

    Reads `run_events`. The failure rate covers finished runs only. Negative durations are caused by clock
    skew and are excluded from the mean and the maximum.
    """
    return runs.compute_job_statistics(run_state(spark, data_dir))


@job
def job_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles for each job's successful runs.

    Reads `run_events`. The p50, p90 and p99 values are observed durations, taken from a sketch with a rank
    error of 0.1 percent. They can be used to set timeouts.
    """
    return runs.compute_duration_quantiles(run_state(spark, data_dir))


@job
def run_duration_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-03-13"
) -> DataFrame:
    """Train a model on runs started before `train_before`, and predict the durations of later runs.

    Reads `run_events`. Returns one row per later successful run; a run that took several times its predicted
    duration is worth investigating. See `operators.durations` for the model.
    """
    measurable_runs = stage(
        durations.filter_measurable_runs(run_state(spark, data_dir))
    )
    is_train = F.col("started_at") < F.lit(train_before).cast("timestamp")
    predictions = durations.predict(
        durations.fit(measurable_runs.filter(is_train)),
        measurable_runs.filter(~is_train),
    )
    return predictions.select(
        "run_id",
        *JOB,
        *alias_columns(actual_seconds="duration_seconds"),
        "predicted_seconds",
    )


@job
def run_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per run with all its datasets and facets, and summarise the records.

    Reads `run_events` and writes `run_records`. Producers split metadata across a run's events, such as
    inputs at the start and outputs at the end, so events are merged additively.
    """

    def format_facet_names(facets_column: str) -> Column:
        return F.array_join(F.map_keys(facets_column), ",")

    records = lineage.run_records(read_table(spark, data_dir, "run_events"))
    return replace_table(
        records, f"{resolve_output_folder(spark, output_dir)}/run_records"
    ).select(
        "run_id",
        "events",
        *alias_columns(
            input_count=F.size("inputs"),
            output_count=F.size("outputs"),
            run_facet_names=format_facet_names("run_facets"),
            job_facet_names=format_facet_names("job_facets"),
        ),
    )


@job
def parent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each child run to its parent run and flag orphans.

    Reads `run_events`. Returns one row per run that references a parent, with the states of both. A run is an
    orphan if its parent never emitted an event, which usually means that the scheduler is not instrumented.
    """
    return runs.get_parent_links(read_table(spark, data_dir, "run_events"))


@job
def run_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's root run and its depth in the hierarchy.

    Reads `run_events`. Returns one row per run, for hierarchies of any depth. The outcome is 'root',
    'external' if the root run emitted no events, or 'cycle' if the parent references form a cycle.
    """
    return runs.find_root_runs(read_table(spark, data_dir, "run_events"))


@job
def run_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completion and failures across each root run and its descendants.

    Reads `run_events`. Returns one row per root run that has children. The whole hierarchy is checked because
    a root may report COMPLETE while its descendants are still running or have failed.
    """
    return runs.summarize_run_hierarchies(read_table(spark, data_dir, "run_events"))


@job
def nominal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start delay of scheduled runs, and find gaps and overlaps between their intervals.

    Reads `run_events`. Returns one row per run with a scheduled interval. A gap before the job's next interval
    is time that no run covers, and an overlap is time that two runs cover.
    """
    return runs.compute_schedule_adherence(read_table(spark, data_dir, "run_events"))
