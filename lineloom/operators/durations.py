"""A run duration model for detecting unusually slow runs.

Durations vary multiplicatively, so the model uses log durations, and quartiles make it robust to
outliers such as hung runs. One factor shared by all jobs accounts for lower cluster load at weekends.
Each job's typical duration is shrunk towards the estimate for jobs of the same kind, which is in turn
shrunk towards the global estimate, so jobs with little or no history still get a sensible prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.operators.events import JOB
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage

# Log durations are binned in steps of one percent. A microsecond and a century are under 4,000 steps
# apart, so exact quartiles need only a small histogram regardless of how many runs a job has.
_STEPS_PER_UNIT = 100

# Weight of the prior (the broader group's estimate), as a pseudo-count of runs.
_PRIOR_RUNS = 0.25


def filter_measurable_runs(runs: DataFrame) -> DataFrame:
    """Filter `run_states` output to successful runs with a positive duration."""
    return runs.filter((F.col("state") == "COMPLETE") & (F.col("duration_seconds") > 0))


def fit(runs: DataFrame) -> DataFrame:
    """Fit a histogram model on `filter_measurable_runs` output. Models of separate periods are additive."""
    step = (
        F.round(F.log("duration_seconds") * _STEPS_PER_UNIT).cast("int").alias("step")
    )
    return stage(runs.groupBy(*JOB, *_features(), step).agg(F.count("*").alias("runs")))


def predict(model: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `predicted_seconds` based only on each run's job and start time; null if the model is empty."""
    weekend_offset = F.when(F.col("at_weekend"), _weekend_steps(model)).otherwise(0)
    weekday_model = model.withColumn("step", F.col("step") - weekend_offset)
    quartiles = F.percentile("step", [0.25, 0.5, 0.75], F.col("runs"))
    trimean = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4

    estimates = runs.select(
        "*", *_features(), weekday_model.agg(trimean).scalar().alias("_estimate")
    )
    for keys in (["work_kind"], JOB):
        group_stats = weekday_model.groupBy(*keys).agg(
            *alias_columns(_typical=trimean, _runs=F.sum("runs"))
        )
        weight = F.col("_runs") / (F.col("_runs") + _PRIOR_RUNS)
        shrunk_estimate = weight * F.col("_typical") + (1 - weight) * F.col("_estimate")
        estimates = (
            skew_aware_lookup_join(estimates, group_stats, keys, "left")
            .withColumn("_estimate", F.coalesce(shrunk_estimate, "_estimate"))
            .drop("_typical", "_runs")
        )
    predicted = F.exp((F.col("_estimate") + weekend_offset) / _STEPS_PER_UNIT)
    return estimates.select(*runs.columns, predicted.alias("predicted_seconds"))


def _features() -> list[Column]:
    """The kind of work, such as `load` for the job `nightly.load_orders`, and the kind of day."""
    last_segment = F.substring_index("job_name", ".", -1)
    return alias_columns(
        work_kind=F.substring_index(last_segment, "_", 1),
        at_weekend=F.weekday("started_at") >= 5,
    )


def _weekend_steps(model: DataFrame) -> int:
    """Return the median per-job weekend offset in log steps, or 0 if no job ran on both weekdays and weekends."""
    weekday_median, weekend_median = (
        F.percentile(
            F.when(F.col("at_weekend") == is_weekend, F.col("step")), 0.5, F.col("runs")
        )
        for is_weekend in (False, True)
    )
    per_job = model.groupBy(*JOB).agg((weekend_median - weekday_median).alias("steps"))
    return round(per_job.agg(F.median("steps")).first()[0] or 0)
