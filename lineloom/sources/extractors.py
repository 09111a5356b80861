"""Extractors that derive a scheduled task's input and output datasets based on its operator class.

An extractor is a function that takes the task instances of its operator classes and returns their
metadata: one row per `instance_id` with the four columns of `facets.event_metadata`.
"""

import pkgutil
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets, uris
from lineloom.functions.columns import (
    size_or_zero,
    first_matching_label,
    concat_ws_strict,
    alias_columns,
    null_if_empty,
    non_null_array,
    make_struct,
    translate,
    union_all,
)
from lineloom.functions.naming import location_dataset, name_part
from lineloom.functions.sql_text import extract_sql_tables
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage
from lineloom.sources import query_history, warehouse
from lineloom.sources.catalogue import TABLE_KEY, collect_table_fields
from lineloom.sources.custom_extractors import Extractor, run_with_error_isolation
from lineloom.sources.tasks import CODE_OPERATORS, job_name

# Operators with built-in lineage support. Validation operators report lineage through validation results.
SQL_OPERATORS = ("PostgresOperator", "SnowflakeOperator")
WAREHOUSE_OPERATORS = ("BigQueryOperator", "BigQueryExecuteQueryOperator")
VALIDATION_OPERATORS = ("GreatExpectationsOperator",)

DEFAULT_SCHEMA = "public"


def parse_sql_tasks(instances: DataFrame) -> DataFrame:
    """Return SQL tasks with their parsed `tables` and database details, excluding credentials."""
    is_snowflake = F.col("operator_class") == "SnowflakeOperator"
    data_source = F.when(
        is_snowflake,
        F.concat(F.lit("snowflake://"), uris.uri_component("conn_uri", "host")),
    ).otherwise(F.concat(F.lit("postgres://"), uris.host_and_port("conn_uri")))
    tasks = instances.filter(
        F.col("operator_class").isin(*SQL_OPERATORS) & F.isnotnull("conn_uri")
    ).select(
        "instance_id",
        "sql_text",
        *alias_columns(
            is_snowflake=is_snowflake,
            data_source=data_source,
            database=F.coalesce(
                null_if_empty("database_name"), uris.extract_database("conn_uri")
            ),
            external_query_id=F.when(F.size("query_ids") == 1, F.get("query_ids", 0)),
        ),
    )
    return query_history.with_parsed_tables(tasks, F.lit(DEFAULT_SCHEMA))


def extract_sql_lineage(tasks: DataFrame, db_columns: DataFrame) -> DataFrame:
    """Return the tables from `parse_sql_tasks` that exist in the catalogue. Only outputs include `fields`."""

    def normalize_case(identifier: Column) -> Column:
        return F.when(F.col("is_snowflake"), F.upper(identifier)).otherwise(identifier)

    task_columns = ("instance_id", "external_query_id", "data_source")
    table_columns = alias_columns(
        table_catalog=normalize_case(F.col("database")),
        table_schema=normalize_case(name_part("table_name", 2)),
        table_name=normalize_case(name_part("table_name", 1)),
    )
    is_output = F.col("role") == "output"
    table_refs = query_history.explode_table_references(
        tasks, *task_columns, "is_snowflake", "database"
    ).select(*task_columns, "role", *table_columns)
    return skew_aware_lookup_join(
        table_refs.distinct(), collect_table_fields(db_columns), TABLE_KEY
    ).select(
        "instance_id",
        "role",
        *alias_columns(
            dataset_namespace="data_source",
            dataset_name=concat_ws_strict(".", *TABLE_KEY[1:]),
            field_count=F.when(is_output, F.col("field_count")).otherwise(0),
            external_query_id="external_query_id",
            source_uri=concat_ws_strict("/", "data_source", "table_catalog"),
            fields=F.when(is_output, F.col("fields")),
        ),
    )


def extract_sql_metadata(tasks: DataFrame, lineage: DataFrame) -> DataFrame:
    """Build SQL task metadata from the results of `parse_sql_tasks` and `extract_sql_lineage`."""
    dataset_facets = {
        "dataSource": facets.data_source("dataset_namespace", "source_uri"),
        "schema": facets.schema("fields"),
    }
    entry = facets.dataset_entry("dataset_namespace", "dataset_name", dataset_facets)
    datasets = lineage.groupBy("instance_id").agg(
        *facets.collect_datasets("role", entry)
    )
    query_facet = facets.optional_facet(
        "external_query_id", externalQueryId="external_query_id", source="data_source"
    )
    metadata = facets.event_metadata(
        run_facets=facets.facet_map({"externalQuery": query_facet}),
        job_facets=facets.facet_map({"sql": facets.sql("sql_text")}),
        inputs="inputs",
        outputs="outputs",
    )
    return tasks.join(datasets, "instance_id", "left").select("instance_id", *metadata)


def extract_warehouse_job_ids(instances: DataFrame) -> DataFrame:
    """Return warehouse tasks with their SQL and recorded `job_id`, if any."""
    tasks = instances.filter(F.col("operator_class").isin(*WAREHOUSE_OPERATORS))
    return tasks.select(
        "instance_id",
        "sql_text",
        *alias_columns(job_name=job_name(), job_id=F.get("query_ids", 0)),
    )


def join_warehouse_jobs(instances: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join warehouse tasks to jobs from `get_latest_jobs`, adding each job's `outcome` and metrics."""
    outcome = F.when(F.isnull("job_id"), "no_job_id").otherwise(
        F.coalesce("job_class", F.lit("not_found"))
    )
    job_columns = {
        "outcome": outcome,
        "input_count": size_or_zero(F.when(warehouse.is_finished(), F.col("inputs"))),
        "output_name": F.when(warehouse.is_finished(), F.col("output.dataset_name")),
    }
    tasks = skew_aware_lookup_join(
        extract_warehouse_job_ids(instances), jobs.drop("sql_text"), ["job_id"], "left"
    )
    return tasks.withColumns(job_columns).drop("inputs", "output")


def extract_warehouse_metadata(
    instances: DataFrame, jobs: DataFrame, db_columns: DataFrame
) -> DataFrame:
    """Build warehouse task metadata, adding an error facet to tasks without a usable job document."""
    is_unusable = ~F.col("outcome").isin(*warehouse.FINISHED_CLASSES)
    error_facet = make_struct(
        clientError=F.concat(F.lit("no usable job document: "), "outcome"),
        parserError=extract_sql_tables("sql_text")["error"],
    )
    metadata = facets.event_metadata(
        run_facets=facets.facet_map(
            {
                **warehouse.build_job_run_facets(),
                "bigQuery_error": F.when(is_unusable, error_facet),
            }
        ),
        job_facets=facets.facet_map({"sql": facets.sql("sql_text")}),
        inputs="inputs",
        outputs="outputs",
    )
    tasks = skew_aware_lookup_join(
        join_warehouse_jobs(instances, jobs),
        warehouse.build_job_datasets(jobs, db_columns),
        ["job_id"],
        "left",
    )
    return tasks.select("instance_id", *metadata)


def _build_source_code_facets(withhold_code: bool) -> Column:
    language = translate("operator_class", CODE_OPERATORS)
    include_code = (
        language.isNotNull() & F.isnotnull("source_code") & F.lit(not withhold_code)
    )
    return facets.facet_map(
        {
            "sourceCode": F.when(
                include_code, make_struct(language=language, sourceCode="source_code")
            )
        }
    )


def _build_unknown_operator_facets() -> Column:
    item = make_struct(
        name=F.coalesce("operator_class", F.lit("")), type=F.lit("operator")
    )
    return facets.facet_map(
        {"unknownSourceAttribute": make_struct(unknownItems=F.array(item))}
    )


def extract_unknown_operator_metadata(
    instances: DataFrame, withhold_code: bool = False
) -> DataFrame:
    """Build metadata for tasks without lineage: an unknown-source facet and, unless withheld, any source code."""
    return instances.select(
        "instance_id",
        *facets.event_metadata(
            _build_unknown_operator_facets(), _build_source_code_facets(withhold_code)
        ),
    )


def locations_in_code(instances: DataFrame) -> DataFrame:
    """Extract lineage from storage paths. Register this for operators that run copy-style commands.

    The last object store or HDFS location in `source_code` is the output, and the others are inputs.
    """
    locations = F.regexp_extract_all(
        "source_code", F.lit(r"""\b(?:s3|gs|hdfs)://[^\s'",;)]+"""), 0
    )

    def to_dataset_entry(location: Column) -> Column:
        dataset = location_dataset(location)
        return facets.dataset_entry(dataset["namespace"], dataset["name"])

    sources = F.slice(locations, 1, F.greatest(F.size(locations) - 1, F.lit(0)))
    target = non_null_array(F.try_element_at(locations, F.lit(-1)))
    metadata = facets.event_metadata(
        inputs=F.transform(F.array_distinct(sources), to_dataset_entry),
        outputs=F.transform(target, to_dataset_entry),
    )
    return instances.select("instance_id", *metadata)


def extractors_from_config(config: Mapping[str, str]) -> dict[str, Extractor]:
    """Load extractors from an `{operator class: "package.module:function"}` mapping."""
    return {
        operator: pkgutil.resolve_name(import_path)
        for operator, import_path in config.items()
    }


@dataclass(frozen=True)
class ExtractorRegistry:
    """Registry of built-in extractors, with `custom` overrides keyed by operator class."""

    custom: Mapping[str, Extractor] = field(default_factory=dict)
    withhold_code: bool = False

    def kind(self) -> Column:
        """Return the extractor type for an instance: 'custom', 'built_in', 'code_only' or 'none'."""
        operator = F.col("operator_class")
        return first_matching_label(
            [
                ("custom", operator.isin(list(self.custom))),
                (
                    "built_in",
                    operator.isin(
                        *SQL_OPERATORS, *WAREHOUSE_OPERATORS, *VALIDATION_OPERATORS
                    ),
                ),
                ("code_only", operator.isin(*CODE_OPERATORS)),
            ],
            "none",
        )

    def lacks_lineage(self) -> Column:
        """Return whether an instance has no extractor that can identify its datasets."""
        return self.kind().isin("code_only", "none")

    def coverage(self, instances: DataFrame) -> DataFrame:
        """Return the extractor type and usage metrics for each operator class."""
        usage_metrics = {
            "instances": F.count("*"),
            "tasks": F.count_distinct("dag_id", "task_id"),
            "last_scheduled": F.max("execution_date"),
        }
        return (
            instances.groupBy(
                F.coalesce("operator_class", F.lit("")).alias("operator_class")
            )
            .agg(*alias_columns(**usage_metrics))
            .select(
                "operator_class",
                *alias_columns(
                    extractor=self.kind(), unknown_source=self.lacks_lineage()
                ),
                *usage_metrics,
            )
        )

    def without_lineage(self, instances: DataFrame) -> DataFrame:
        """Return metadata for instances that have no lineage extractor."""
        return extract_unknown_operator_metadata(
            instances.filter(self.lacks_lineage()), self.withhold_code
        )

    def custom_metadata(self, instances: DataFrame) -> DataFrame:
        """Run custom extractors on matching instances and return the metadata, `outcome` and any `error`.

        If the outcome is 'failed' or 'empty' rather than 'extracted', the operator is reported as an unknown source.
        """
        empty_df = instances.limit(0).select(
            "instance_id", *facets.event_metadata(), F.lit("").alias("error")
        )
        operator = F.col("operator_class")
        results = [
            run_with_error_isolation(extractor, instances.filter(operator == name))
            for name, extractor in self.custom.items()
        ]
        is_empty = size_or_zero("inputs") + size_or_zero("outputs") == 0
        outcome = first_matching_label(
            [("failed", F.isnotnull("error")), ("empty", is_empty)], "extracted"
        )
        run_facets, *other_columns = (
            F.when(F.isnull("error"), F.col(column))
            for column in facets.METADATA_COLUMNS
        )
        fallback_facets = F.when(
            outcome != "extracted", _build_unknown_operator_facets()
        )
        metadata = facets.event_metadata(
            facets.merge_facets(run_facets, fallback_facets), *other_columns
        )
        custom_instances = instances.filter(self.kind() == "custom").select(
            "instance_id", "operator_class"
        )
        deduplicated = union_all([empty_df, *results]).dropDuplicates(["instance_id"])
        joined = custom_instances.join(deduplicated, "instance_id", "left")
        return joined.select(
            "instance_id", *metadata, outcome.alias("outcome"), "error"
        )

    def metadata(
        self, instances: DataFrame, jobs: DataFrame, db_columns: DataFrame
    ) -> DataFrame:
        """Extract metadata for all instances, using jobs from `warehouse.get_latest_jobs` and the catalogue."""
        built_in_instances = instances.filter(self.kind() == "built_in")
        sql_tasks = stage(parse_sql_tasks(built_in_instances))
        return (
            extract_sql_metadata(sql_tasks, extract_sql_lineage(sql_tasks, db_columns))
            .unionByName(
                extract_warehouse_metadata(built_in_instances, jobs, db_columns)
            )
            .unionByName(self.without_lineage(instances))
            .unionByName(self.custom_metadata(instances).drop("outcome", "error"))
        )
