"""Convert data quality suite results to metrics, assertions and run events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets, uris
from lineloom.functions.columns import (
    size_or_zero,
    first_matching_label,
    concat_ws_strict,
    let,
    alias_columns,
    null_if_empty,
    non_null_array,
    make_struct,
    with_computed_columns,
)
from lineloom.functions.documents import Json, json_root
from lineloom.functions.ids import stable_uuid
from lineloom.functions.naming import name_part
from lineloom.functions.sql_text import extract_sql_tables
from lineloom.functions.times import format_iso_timestamp
from lineloom.operators.quality_reports import (
    TABLE_METRICS,
    to_metrics_facet,
    quantile_metric_name,
)
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.sources.catalogue import TABLE_KEY, collect_table_fields

DEFAULT_NAMESPACE = "default"

RESULTS_SCHEMA = """array<struct<
    success:variant,
    expectation_config:struct<expectation_type:string,kwargs:struct<column:string>>,
    result:variant>>"""

# Sources of the standard metrics: (expectation type, metric name, result field holding the value).
METRIC_SOURCES = (
    ("expect_table_row_count_to_be_between", "rowCount", "observed_value"),
    ("expect_table_row_count_to_equal", "rowCount", "observed_value"),
    ("expect_column_values_to_not_be_null", "nullCount", "unexpected_count"),
    (
        "expect_column_unique_value_count_to_be_between",
        "distinctCount",
        "observed_value",
    ),
    ("expect_column_sum_to_be_between", "sum", "observed_value"),
    ("expect_column_sum_to_be_between", "count", "element_count"),
    ("expect_column_min_to_be_between", "min", "observed_value"),
    ("expect_column_max_to_be_between", "max", "observed_value"),
)
QUANTILE_EXPECTATION = "expect_column_quantile_values_to_be_between"


def with_parsed_results(validations: DataFrame) -> DataFrame:
    """Deduplicate validations and add parsed `results`, which is null unless `results_json` is a JSON array."""
    deduplicated = validations.dropDuplicates(["validation_id"])
    return with_computed_columns(
        deduplicated, results=json_root("results_json").read(RESULTS_SCHEMA)
    )


def with_datasets(validations: DataFrame) -> DataFrame:
    """Replace the source columns, which may contain credentials, with the validated datasets.

    The `dataset_names` share one `dataset_namespace` and `source_uri`. A validation of a custom
    query applies to every table the query reads. `database` holds the data source and catalog
    used to look up the datasets in the column catalogue.
    """
    source = F.when(F.isnotnull("file_path"), _file_source()).when(
        F.isnotnull("source_url"), _database_source()
    )
    return (
        validations.select("*", F.inline(F.array(source)))
        .withColumn("database", F.when(F.isnull("file_path"), _catalogued_database()))
        .withColumn(
            "job_name",
            F.coalesce("job_name", concat_ws_strict(".", "suite_name", "batch_id")),
        )
        .drop("source_url", "file_path")
    )


def _catalogued_database() -> Column:
    scheme = uris.uri_component("source_url", "scheme")
    data_source = (
        F.when(
            scheme.isin("postgres", "postgresql"),
            F.concat(F.lit("postgres://"), uris.host_and_port("source_url")),
        )
        .when(
            scheme == "snowflake",
            concat_ws_strict("://", scheme, uris.uri_component("source_url", "host")),
        )
        .when(scheme == "bigquery", scheme)
    )
    return make_struct(
        data_source=data_source, catalog=uris.extract_database("source_url")
    )


def _collect_dataset_fields(validations: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Build `fields_of`, a map of dataset name to fields, for each validation with catalogued datasets."""
    data_source = F.col("database.data_source")
    name = F.col("name")
    catalog = F.when(data_source == "bigquery", name_part(name, 3)).otherwise(
        F.col("database.catalog")
    )
    parts = [
        catalog,
        F.coalesce(name_part(name, 2), F.lit("public")),
        name_part(name, 1),
    ]
    normalized_parts = [
        F.when(data_source.startswith("snowflake:"), F.upper(part)).otherwise(part)
        for part in parts
    ]
    tables = (
        validations.filter(data_source.isNotNull())
        .select("validation_id", "database", F.explode("dataset_names").alias("name"))
        .withColumns(dict(zip(TABLE_KEY, [data_source, *normalized_parts])))
    )
    fields_map = F.map_from_entries(F.collect_list(F.struct("name", "fields"))).alias(
        "fields_of"
    )
    return (
        skew_aware_lookup_join(tables, collect_table_fields(db_columns), TABLE_KEY)
        .groupBy("validation_id")
        .agg(fields_map)
    )


def _file_source() -> Column:
    scheme, host, path = (
        uris.uri_component("file_path", name) for name in ("scheme", "host", "path")
    )
    namespace = F.coalesce(
        concat_ws_strict("://", null_if_empty(scheme), null_if_empty(host)),
        F.lit("file"),
    )
    return make_struct(
        dataset_namespace=namespace, source_uri=namespace, dataset_names=F.array(path)
    )


def _database_source() -> Column:
    scheme = uris.uri_component("source_url", "scheme")
    host = uris.uri_component("source_url", "host")
    is_bigquery = scheme == "bigquery"

    def build_dataset_name(schema: Column, table: Column) -> Column:
        schema = F.when(
            is_bigquery,
            concat_ws_strict(".", host, uris.extract_database("source_url")),
        ).otherwise(schema)
        return F.when(table.isNotNull(), F.concat_ws(".", schema, table))

    inputs = extract_sql_tables("custom_sql")["inputs"]
    query_datasets = F.transform(
        inputs, lambda name: build_dataset_name(name_part(name, 2), name_part(name, 1))
    )
    declared_datasets = non_null_array(
        build_dataset_name(F.col("table_schema"), F.col("table_name"))
    )
    return make_struct(
        dataset_namespace=F.when(is_bigquery, scheme).otherwise(
            concat_ws_strict("://", scheme, host)
        ),
        source_uri=F.when(is_bigquery, scheme).when(
            uris.has_scheme_prefix("source_url"), uris.base_url("source_url")
        ),
        dataset_names=F.when(F.isnull("custom_sql"), declared_datasets).otherwise(
            F.array_distinct(query_datasets)
        ),
    )


def metrics(validations: DataFrame) -> DataFrame:
    """Extract standard metrics from `with_parsed_results` output, keeping the last of any duplicate expectations."""

    def extract_metric_entries(expectation_result: Column) -> Column:
        expectation_type = expectation_result["expectation_config"]["expectation_type"]
        column = null_if_empty(
            expectation_result["expectation_config"]["kwargs"]["column"]
        )
        result = Json(expectation_result["result"])

        def build_metric_entry(
            expectation: str, metric: str, metric_values: Column
        ) -> Column:
            column_name = F.lit("") if metric in TABLE_METRICS else column
            entry = make_struct(
                key=make_struct(column_name=column_name, group=F.lit(metric)),
                value=metric_values,
            )
            return F.when(
                (expectation_type == expectation) & column_name.isNotNull(), entry
            )

        observed = result["observed_value"]
        quantiles = F.zip_with(
            observed["quantiles"].items,
            observed["values"].items,
            lambda fraction, value: make_struct(
                key=quantile_metric_name(Json(fraction).number),
                value=Json(value).number,
            ),
        )
        quantiles = F.map_from_entries(
            F.filter(quantiles, lambda entry: entry["key"].isNotNull())
        )
        return non_null_array(
            build_metric_entry(QUANTILE_EXPECTATION, "quantiles", quantiles),
            *[
                build_metric_entry(
                    expectation,
                    metric,
                    F.create_map(F.lit(metric), result[field].number),
                )
                for expectation, metric, field in METRIC_SOURCES
            ],
        )

    deduplicated_metrics = F.map_from_entries(
        F.flatten(F.transform("results", extract_metric_entries))
    )
    return (
        validations.select(
            "validation_id", F.explode(deduplicated_metrics).alias("subject", "figures")
        )
        .select(
            "validation_id",
            "subject.column_name",
            F.explode("figures").alias("metric", "value"),
        )
        .dropna(subset="value")
    )


def assertions() -> Column:
    """Convert a validation's `results` to an array of (assertion, success, column) structs."""
    return F.transform(
        "results",
        lambda expectation_result: make_struct(
            assertion=expectation_result["expectation_config"]["expectation_type"],
            success=Json(expectation_result["success"]).flag,
            column=expectation_result["expectation_config"]["kwargs"]["column"],
        ),
    )


def extract_assertion_results(validations: DataFrame) -> DataFrame:
    """Explode parsed `results` into one row per assertion, with its observed value or unexpected count."""
    config = F.col("outcome.expectation_config")
    result = Json("outcome.result")
    return validations.select(
        "*", F.posexplode("results").alias("position", "outcome")
    ).select(
        "validation_id",
        "position",
        "validated_at",
        "suite_name",
        *alias_columns(
            assertion=config["expectation_type"],
            column_name=config["kwargs"]["column"],
            success=Json("outcome.success").flag,
            observed=F.coalesce(
                result["observed_value"].number, result["unexpected_count"].number
            ),
        ),
    )


def count_assertions_by_dataset(validations: DataFrame) -> DataFrame:
    """Count total and failed assertions per validation and dataset."""
    failed_count = let(
        assertions(),
        lambda items: size_or_zero(F.filter(items, lambda item: ~item["success"])),
    )
    return validations.select(
        "validation_id",
        "dataset_namespace",
        F.explode("dataset_names").alias("dataset_name"),
        "job_name",
        *alias_columns(
            event_time="validated_at",
            assertions=size_or_zero("results"),
            failed=failed_count,
        ),
    )


def as_events(
    validations: DataFrame, db_columns: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Build one COMPLETE event per validation, with metrics, assertions and any catalogued schema on its inputs."""
    quality_facets = facets.facet_map(
        {
            "dataQualityMetrics": F.col("metrics"),
            "dataQualityAssertions": facets.optional_facet(
                "results", assertions=assertions()
            ),
        }
    )

    def build_input_dataset(name: Column) -> Column:
        dataset_facets = {
            "dataSource": facets.data_source("dataset_namespace", "source_uri"),
            "schema": facets.schema(F.try_element_at("fields_of", name)),
        }
        return facets.dataset_entry(
            "dataset_namespace", name, dataset_facets
        ).withField("role_facets", quality_facets)

    suite_facet = make_struct(
        expectation_suite_name="suite_name",
        validation_time=format_iso_timestamp("validated_at"),
    )
    event_columns = facets.event_columns(
        "validations",
        run_facets=facets.facet_map({"great_expectations_meta": suite_facet}),
        job_facets=facets.facet_map({"sql": facets.sql("custom_sql")}),
        inputs=F.transform("dataset_names", build_input_dataset),
    )
    run_columns = {
        "event_type": F.lit("COMPLETE"),
        "event_time": F.col("validated_at"),
        "run_id": stable_uuid("validation", "validation_id"),
        "job_namespace": F.lit(namespace),
    }
    metrics_df = to_metrics_facet(metrics(validations), ["validation_id"])
    enriched_df = validations.join(
        _collect_dataset_fields(validations, db_columns), "validation_id", "left"
    )
    return (
        enriched_df.join(metrics_df, "validation_id", "left")
        .withColumns(run_columns)
        .select("validation_id", *event_columns)
    )


def rejected(validations: DataFrame) -> DataFrame:
    """Return validations that have unparseable results or no dataset, with the rejection `reason`."""
    reason = first_matching_label(
        [
            ("unreadable_results", F.isnull("results")),
            ("no_dataset", size_or_zero("dataset_names") == 0),
        ]
    )
    return validations.select(
        "validation_id", "results_json", reason.alias("reason")
    ).dropna(subset="reason")
