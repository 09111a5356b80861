"""Extract data quality metrics and assertions from event facets, and build facets from metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct
from lineloom.functions.documents import Json, document, json_root, with_parsed_json
from lineloom.operators.events import (
    DATASET_KEY,
    explode_dataset_entries,
    get_latest_reports,
)
from lineloom.operators.ordered import with_previous_row
from lineloom.session import stage

# Table-level and column-level metrics of the data quality facet, with their SQL types.
TABLE_METRICS = {"rowCount": "bigint", "bytes": "bigint"}
COLUMN_METRICS = {
    "nullCount": "bigint",
    "distinctCount": "bigint",
    "sum": "double",
    "count": "double",
    "min": "double",
    "max": "double",
}
QUANTILE_PREFIX = "quantile_"


def quantile_metric_name(fraction: Column) -> Column:
    """Return the metric name of a quantile, with the fraction in its shortest decimal form."""
    decimal_string = fraction.try_cast("decimal(38,30)").try_cast("string")
    return F.concat(
        F.lit(QUANTILE_PREFIX), F.regexp_replace(decimal_string, r"\.?0+\z", "")
    )


def metrics(events: DataFrame) -> DataFrame:
    """Extract one `value` per run, input dataset, `column_name` ('' for table-level metrics) and `metric`."""
    facets = F.col("role_facets")
    reports = get_latest_reports(
        explode_dataset_entries(events, ["input"], role_facets=True),
        F.coalesce(facets["dataQualityMetrics"], facets["dataQuality"]),
    )

    def make_metric(column_name: Column, metric: Column, value: Json) -> Column:
        return make_struct(column_name=column_name, metric=metric, value=value.number)

    def extract_column_metrics(entry: Column) -> Column:
        column_name = entry["key"]
        values = Json(entry["value"])
        scalar_metrics = [
            make_metric(column_name, F.lit(metric), values[metric])
            for metric in COLUMN_METRICS
        ]
        quantiles = F.transform(
            F.map_entries(values["quantiles"].members),
            lambda quantile: make_metric(
                column_name,
                F.concat(F.lit(QUANTILE_PREFIX), quantile["key"]),
                Json(quantile["value"]),
            ),
        )
        return F.concat(F.array(*scalar_metrics), F.coalesce(quantiles, F.array()))

    report = document("facet")
    table_metrics = [
        make_metric(F.lit(""), F.lit(metric), report[metric])
        for metric in TABLE_METRICS
    ]
    column_metrics = F.flatten(
        F.transform(
            F.map_entries(report["columnMetrics"].members), extract_column_metrics
        )
    )
    all_metrics = F.concat(
        F.array(*table_metrics), F.coalesce(column_metrics, F.array())
    )
    return (
        with_parsed_json(reports, facet="report")
        .select("run_id", *DATASET_KEY, F.inline(all_metrics), "event_time")
        .dropna(subset="value")
    )


def compute_metric_drift(events: DataFrame) -> DataFrame:
    """Compute each metric's change and relative change since the previous run that reported it."""
    series_keys = [*DATASET_KEY, "column_name", "metric"]
    change = F.col("value") - F.col("previous.value")
    return (
        with_previous_row(
            stage(metrics(events)), series_keys, ["event_time", "run_id"], ["value"]
        )
        .dropna(subset="previous")
        .select(
            *series_keys,
            "run_id",
            "event_time",
            "value",
            *alias_columns(
                previous_value="previous.value",
                change=change,
                relative_change=F.try_divide(change, F.abs("previous.value")),
            ),
        )
    )


def checks(events: DataFrame) -> DataFrame:
    """Extract one row per assertion from the latest report for each run and input, regardless of producer."""
    facets = F.col("facets")
    role_facets = F.col("role_facets")
    reports = get_latest_reports(
        explode_dataset_entries(events, ["input"], facets=True, role_facets=True),
        F.coalesce(
            role_facets["dataQualityAssertions"],
            facets["dataQualityAssertions"],
            role_facets["greatExpectations_assertions"],
        ),
    )
    assertions = json_root("report")["assertions"].read(
        "array<struct<assertion:string,expectationType:string,column:string,success:variant>>"
    )
    return (
        reports.select(*DATASET_KEY, "event_time", F.explode(assertions).alias("check"))
        .select(
            *DATASET_KEY,
            "event_time",
            *alias_columns(
                column_name=F.coalesce("check.column", F.lit("")),
                assertion=F.coalesce("check.assertion", "check.expectationType"),
                success=Json("check.success").flag,
            ),
        )
        .dropna(subset=["assertion", "success"])
    )


def compute_pass_rates(events: DataFrame) -> DataFrame:
    """Compute the pass rate of `checks` per dataset, column, assertion and day."""
    return (
        checks(events)
        .groupBy(
            *DATASET_KEY,
            "column_name",
            "assertion",
            F.to_date("event_time").alias("day"),
        )
        .agg(*alias_columns(checks=F.count("*"), passed=F.count_if("success")))
        .withColumn("pass_rate", F.col("passed") / F.col("checks"))
    )


def to_metrics_facet(metric_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot metric rows into one `metrics` struct of data quality facet fields per key. Inverse of `metrics()`."""
    metric = F.col("metric")
    value = F.col("value")
    column_name = F.col("column_name")

    def pivot_metrics(metric_types: dict[str, str]) -> dict[str, Column]:
        return {
            name: F.max(F.when(metric == name, value)).try_cast(sql_type)
            for name, sql_type in metric_types.items()
        }

    quantile = make_struct(
        key=F.substr(metric, F.lit(len(QUANTILE_PREFIX) + 1)), value=value
    )
    quantiles = F.sort_array(
        F.collect_list(F.when(metric.startswith(QUANTILE_PREFIX), quantile))
    )
    quantiles = F.when(F.size(quantiles) > 0, F.map_from_entries(quantiles))
    metrics_by_column = (
        metric_rows.dropna(subset="value")
        .groupBy(*keys, "column_name")
        .agg(
            *alias_columns(
                **pivot_metrics(TABLE_METRICS),
                own=make_struct(**pivot_metrics(COLUMN_METRICS), quantiles=quantiles),
            )
        )
    )
    column_entries = F.collect_list(
        F.when(column_name != "", F.struct("column_name", "own"))
    )
    facet = make_struct(
        **{name: F.max(name) for name in TABLE_METRICS},
        columnMetrics=F.map_from_entries(column_entries),
    )
    return metrics_by_column.groupBy(*keys).agg(facet.alias("metrics"))
