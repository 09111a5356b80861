"""Jobs that compute data quality metrics, and jobs that report on the metrics in stored events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import finite, alias_columns, union_all
from lineloom.functions.facets import facet_map
from lineloom.operators import describe, expectations, profiling, quality_reports
from lineloom.operators.expectations import Expectation
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks.files import replace_table
from lineloom.sources.tables import read_table, spread, get_table_path

# Default suite for `quality_suite_run`.
LINEITEM_SUITE = (
    Expectation("row_count", at_least=1000),
    Expectation("row_count", at_least=60_000, at_most=60_000),
    Expectation("null_count", "l_partkey", 0, 0),
    Expectation("distinct_count", "l_linenumber", 1, 10),
    Expectation("repeated_count", "l_orderkey", 0, 0),
    Expectation("sum", "l_quantity", 1000, 200_000),
    Expectation("min", "l_quantity", 0, 200),
    Expectation("max", "l_extendedprice", 500, 5000),
    Expectation("quantile", "l_quantity", 20, 30, fraction=0.5),
    Expectation("quantile", "l_extendedprice", 0, 100_000, fraction=0.95),
    Expectation("outside_count", "l_returnflag", 0, 0, allowed=("A", "N")),
)

DESCRIBED_TABLES = ("customer", "orders", "lineitem", "events", "embeddings")


@job
def quality_suite_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
    suite: Sequence[Expectation] = LINEITEM_SUITE,
) -> DataFrame:
    """Run an expectation suite on a table and store the results as dataset facets.

    Writes `suite_outcomes`. Returns one row per expectation, with the observed value and whether it is within
    bounds. All metrics are exact, and a failed expectation does not stop the others.
    """
    outcomes = stage(expectations.run_suite(read_table(spark, data_dir, table), suite))
    assertions = outcomes.agg(expectations.aggregate_assertions()).scalar()
    metrics_facet = quality_reports.to_metrics_facet(
        expectations.outcomes_to_metrics(outcomes), []
    )
    facets = facet_map(
        {
            "dataQualityMetrics": F.col("metrics"),
            "dataQualityAssertions": F.col("assertions"),
        }
    )
    dataset = metrics_facet.withColumn("assertions", assertions).select(
        *describe.dataset_identity_columns(get_table_path(data_dir, table)),
        facets.alias("input_facets"),
    )
    replace_table(dataset, f"{resolve_output_folder(spark, output_dir)}/suite_outcomes")
    return outcomes.select("expectation_id", "column_name", "observed", "success")


@job
def profile_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
) -> DataFrame:
    """Compute exact metrics for every column of a table and store them as its data quality facet.

    Writes `profile`. Returns one row per column with null and distinct counts. Numeric columns also get the
    sum, min, max and interpolated quartiles of their finite values.
    """
    path = get_table_path(data_dir, table)
    profile = stage(profiling.exact_profile(spread(read_table(spark, data_dir, table))))
    size = alias_columns(
        column_name=F.lit(""), metric=F.lit("bytes"), value="size_bytes"
    )
    metrics = profiling.profile_to_metrics(profile).unionByName(
        describe.stored_size(spark, path).select(*size)
    )
    dataset = quality_reports.to_metrics_facet(metrics, []).select(
        *describe.dataset_identity_columns(path),
        facet_map({"dataQualityMetrics": F.col("metrics")}).alias("input_facets"),
    )
    replace_table(dataset, f"{resolve_output_folder(spark, output_dir)}/profile")
    return profile.drop("repeated_count")


@job
def profile_table_approx(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """Profile a very large table cheaply, using approximate distinct counts and quantiles.

    Returns one row per column, from a single scan that shuffles only sketches. Row and null counts are exact,
    and the estimates are typically within one percent.
    """
    return profiling.approximate_profile(
        read_table(spark, data_dir, table), {**profiling.QUARTILES, "q99": 0.99}
    )


@job
def describe_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = DESCRIBED_TABLES,
) -> DataFrame:
    """Write a dataset record for each of the given tables, and list their columns and sizes.

    Writes `datasets`, where each table is identified by its location and has schema, data source and
    statistics facets. Returns one row per top-level column.
    """

    def build_dataset_record(table: str) -> DataFrame:
        dataset = describe.describe_stored_dataset(
            read_table(spark, data_dir, table), get_table_path(data_dir, table)
        )
        return dataset.withColumn("table_name", F.lit(table))

    datasets = replace_table(
        union_all(map(build_dataset_record, tables)),
        f"{resolve_output_folder(spark, output_dir)}/datasets",
    )
    return datasets.select(
        "*", F.posexplode("fields").alias("position", "field")
    ).select(
        "table_name",
        *alias_columns(
            ordinal=F.col("position") + 1,
            field_name="field.name",
            field_type="field.type",
        ),
        "row_count",
        "size_bytes",
    )


@job
def joined_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the join of orders and customers, and attribute the result to both tables.

    Reads `orders` and `customer`. The join must be non-empty and have no null customer names. Either table
    could cause a failure, so both get a row with the same metrics.
    """
    tables = {
        name: read_table(spark, data_dir, name) for name in ("orders", "customer")
    }
    # Pre-aggregate orders to one row per customer, so customers with many orders do not skew the join.
    customer_totals = (
        tables["orders"]
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(*alias_columns(pairs=F.count("*"), price=F.sum(finite("o_totalprice"))))
        .join(tables["customer"], "c_custkey")
    )
    metrics = customer_totals.agg(
        *alias_columns(
            row_count=F.coalesce(F.sum("pairs"), F.lit(0)),
            distinct_customers=F.count("*"),
            null_names=F.coalesce(
                F.sum(F.when(F.isnull("c_name"), F.col("pairs"))), F.lit(0)
            ),
            total_price=F.sum("price"),
        )
    )
    dataset_name = F.explode(F.array(*map(F.lit, tables))).alias("dataset_name")
    success = (F.col("row_count") >= 1) & (F.col("null_names") == 0)
    return metrics.select(dataset_name, "*", success.alias("success"))


@job
def column_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality metrics that runs reported for their inputs, one value per row.

    Reads `run_events`. Uses only the latest report per run and dataset. Table-level metrics have an empty
    column name, and quantiles are named like `quantile_0.5`.
    """
    return quality_reports.metrics(read_table(spark, data_dir, "run_events"))


@job
def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each reported metric between consecutive runs.

    Reads `run_events`. Returns one row per `column_quality_metrics` value that has a previous value by event
    time, with the absolute and relative change for use in alerting.
    """
    return quality_reports.compute_metric_drift(
        read_table(spark, data_dir, "run_events")
    )


@job
def assertion_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily pass rate of each data quality assertion, regardless of which tool ran it.

    Reads `run_events`. Returns one row per dataset, column, assertion and day. Uses only the latest report
    per run and dataset, so duplicate events are not double-counted.
    """
    return quality_reports.compute_pass_rates(read_table(spark, data_dir, "run_events"))
