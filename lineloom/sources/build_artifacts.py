"""Read and parse the manifest, run results and catalog artifacts of each dbt invocation.

An invocation's three artifacts are stored in one row, so they are joined by node id within that
row, without a shuffle, and then exploded into one row per node.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    first_matching_label,
    concat_ws_strict,
    alias_columns,
    make_struct,
    with_computed_columns,
)
from lineloom.functions.documents import Json, document, with_parsed_json
from lineloom.functions.naming import profile_namespace
from lineloom.functions.times import parse_iso_timestamp
from lineloom.sources.tables import conform_to_schema

# The minimum and maximum supported schema version of each artifact.
SUPPORTED_VERSIONS = {"manifest": (2, 4), "run_results": (2, 4), "catalog": (1, 1)}
COMMANDS = ("run", "build", "test")

# Allowlist of profile keys; the others are dropped because they hold credentials.
PROFILE_KEYS = ("type", "account", "host", "port", "method")

# Catalog statistic names for a table's row count and size in BigQuery, Snowflake and Redshift.
ROW_COUNT_STATS = ("num_rows", "row_count", "rows")
SIZE_STATS = ("num_bytes", "bytes", "size")
REDSHIFT_BLOCK_BYTES = 2**20

MANIFEST_NODES_SCHEMA = """map<string,struct<
    database:string,schema:string,name:string,compiled_sql:string,
    columns:map<string,struct<data_type:string,description:string>>,
    test_metadata:struct<name:string,kwargs:struct<column_name:string>>>>"""
PARENT_MAP_SCHEMA = "map<string,array<string>>"
RESULTS_SCHEMA = """array<struct<
    unique_id:string,status:string,failures:bigint,
    timing:array<struct<name:string,started_at:string,completed_at:string>>>>"""
CATALOG_NODES_SCHEMA = """map<string,struct<
    columns:map<string,struct<type:string,index:int>>,stats:map<string,struct<value:variant>>>>"""

INVOCATION_COLUMNS = (
    "invocation_id",
    "project_name",
    "started_at",
    "finished_at",
    "parent_id",
    "adapter",
    "dataset_namespace",
    "command",
    "tool_version",
)
NODE_KEY = ("invocation_id", "unique_id")


def read_target_folders(
    spark: SparkSession, path: str, project_name: str, profile: Mapping
) -> DataFrame:
    """Read the target folders under `path` into one `build_artifacts` row per invocation."""
    file_glob = "{" + ",".join(SUPPORTED_VERSIONS) + "}.json"
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    json_columns = {
        f"{name}_json": F.max(
            F.when(F.col("_metadata.file_name") == f"{name}.json", F.col("value"))
        )
        for name in SUPPORTED_VERSIONS
    }
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    folders_df = files_df.groupBy(folder).agg(
        *alias_columns(
            modified_at=F.max("_metadata.file_modification_time"), **json_columns
        )
    )

    results = document("results")
    finished_at = F.coalesce(results["metadata"]["generated_at"].time, "modified_at")
    elapsed = F.make_dt_interval(
        secs=F.coalesce(results["elapsed_time"].number, F.lit(0))
    )
    artifacts_df = with_parsed_json(folders_df, results="run_results_json").select(
        *json_columns,
        *alias_columns(
            invocation_id=F.coalesce(
                results["metadata"]["invocation_id"].text, "folder"
            ),
            project_name=F.lit(project_name),
            started_at=finished_at - elapsed,
            finished_at=finished_at,
            profile=make_struct(
                **{key: F.lit(profile.get(key)) for key in PROFILE_KEYS}
            ),
        ),
    )
    return conform_to_schema(
        artifacts_df.dropDuplicates(["invocation_id"]), "build_artifacts"
    )


def parse_invocations(artifacts_df: DataFrame) -> DataFrame:
    """Parse and validate each invocation, adding its `status`, an `accepted` flag and, if accepted, its `nodes`."""
    parsed_df = with_parsed_json(
        artifacts_df, **{name: f"{name}_json" for name in SUPPORTED_VERSIONS}
    )
    enriched_df = parsed_df.withColumns(
        {
            "adapter": F.lower("profile.type"),
            "dataset_namespace": profile_namespace(F.col("profile")),
            "command": document("run_results")["args"]["which"].text,
            "tool_version": document("run_results")["metadata"]["dbt_version"].text,
        }
    )
    is_accepted = F.col("status").isin("ok", "newer")
    all_nodes = F.concat(_manifest_nodes(), _manifest_sources())
    invocations_df = with_computed_columns(
        enriched_df.withColumn("status", _invocation_status()),
        nodes=F.when(is_accepted, all_nodes),
    )
    return invocations_df.select(
        *INVOCATION_COLUMNS, "status", is_accepted.alias("accepted"), "nodes"
    )


def _invocation_status() -> Column:
    unreadable = too_old = too_new = F.lit(False)
    for name, (min_version, max_version) in SUPPORTED_VERSIONS.items():
        should_validate = (
            F.isnotnull("catalog_json") if name == "catalog" else F.lit(True)
        )
        schema_url = document(name)["metadata"]["dbt_schema_version"].text
        version = F.regexp_extract(schema_url, r"/v(\d+)\.json\z", 1).try_cast("double")
        unreadable |= should_validate & ~document(name).is_object
        too_old |= should_validate & (version.isNull() | (version < min_version))
        too_new |= version > max_version
    cases = [
        ("unreadable", unreadable),
        ("bad_version", too_old),
        ("bad_profile", F.isnull("dataset_namespace")),
        ("bad_command", F.isnull("command") | ~F.col("command").isin(*COMMANDS)),
        ("newer", too_new),
    ]
    return first_matching_label(cases, "ok")


def _parse_id_map(json_value: Json, schema: str) -> Column:
    return F.coalesce(json_value.read(schema), F.create_map().cast(schema))


def _build_node_descriptions(section: str) -> Column:
    """Map each id in `section` to a struct of its manifest `node` and its `catalog` entry."""
    return F.map_zip_with(
        _parse_id_map(document("manifest")[section], MANIFEST_NODES_SCHEMA),
        _parse_id_map(document("catalog")[section], CATALOG_NODES_SCHEMA),
        lambda _, node, entry: make_struct(node=node, catalog=entry),
    )


def _build_node_struct(
    unique_id: Column,
    is_source: bool,
    description: Column,
    result: Column,
    parents: Column,
) -> Column:
    return make_struct(
        unique_id=unique_id,
        is_source=F.lit(is_source),
        node=description["node"],
        catalog=description["catalog"],
        result=result,
        parents=parents,
    )


def _manifest_nodes() -> Column:
    """Build a node struct for every id in the manifest nodes, catalog nodes, run results or parent map."""
    results = F.coalesce(
        document("run_results")["results"].read(RESULTS_SCHEMA),
        F.array().cast(RESULTS_SCHEMA),
    )
    # A map keeps the last value of a duplicate key, so reverse the array to keep the first result per id.
    results = F.reverse(
        F.filter(results, lambda result: result["unique_id"].isNotNull())
    )
    runs = F.map_zip_with(
        F.map_from_entries(
            F.transform(results, lambda result: F.struct(result["unique_id"], result))
        ),
        _parse_id_map(document("manifest")["parent_map"], PARENT_MAP_SCHEMA),
        lambda _, result, parents: make_struct(result=result, parents=parents),
    )

    def build_node(unique_id: Column, description: Column, run: Column) -> Column:
        return _build_node_struct(
            unique_id, False, description, run["result"], run["parents"]
        )

    return F.map_values(
        F.map_zip_with(_build_node_descriptions("nodes"), runs, build_node)
    )


def _manifest_sources() -> Column:
    """Build a node struct for every source. Sources are never executed and have no parents."""

    def build_source(unique_id: Column, description: Column) -> Column:
        return _build_node_struct(
            unique_id, True, description, F.lit(None), F.lit(None)
        )

    return F.map_values(
        F.transform_values(_build_node_descriptions("sources"), build_source)
    )


def nodes(invocations_df: DataFrame) -> DataFrame:
    """Explode the accepted rows of `parse_invocations` into one row per node, keeping the invocation columns.

    `node`, `catalog`, `result` and `parents` come from the manifest, the catalog, the run results
    and the parent map respectively; each may be null.
    """
    exploded_df = invocations_df.select(*INVOCATION_COLUMNS, F.inline("nodes"))
    return exploded_df.withColumn(
        "dataset_name",
        concat_ws_strict(".", "node.database", "node.schema", "node.name"),
    )


def is_model() -> Column:
    """Check whether a row of `nodes` is a model in the manifest."""
    return (
        F.col("unique_id").startswith("model.")
        & ~F.col("is_source")
        & F.isnotnull("node")
    )


def is_dataset() -> Column:
    """Check whether a row of `nodes` is a model or a source in the manifest."""
    return is_model() | (F.col("is_source") & F.isnotnull("node"))


def data_parents() -> Column:
    """Filter a node's parents to models and sources."""
    return F.filter("parents", lambda parent: parent.rlike(r"\A(?:model|source)\."))


def execution_time(timestamp_field: str) -> Column:
    """Return `started_at` or `completed_at` of a node's execute step, or the invocation end time if it has no such step."""
    timing = F.get(
        F.filter("result.timing", lambda timing: timing["name"] == "execute"), 0
    )
    return F.when(timing.isNull(), F.col("finished_at")).otherwise(
        parse_iso_timestamp(timing[timestamp_field])
    )


def fields() -> Column:
    """Return a node's columns as (name, type, description), from the catalog if listed there, else the manifest."""
    in_catalog = F.isnotnull("catalog")

    def wrap_columns(struct_name: str) -> Column:
        # Wrap each value in a struct to distinguish a column with null metadata from a missing column.
        return F.transform_values(
            F.coalesce(f"{struct_name}.columns", F.create_map()),
            lambda _, column: make_struct(column=column),
        )

    def build_field(
        name: Column, catalog_entry: Column, manifest_entry: Column
    ) -> Column:
        data_type = F.when(in_catalog, catalog_entry["column"]["type"]).otherwise(
            manifest_entry["column"]["data_type"]
        )
        field = make_struct(
            name=name,
            type=data_type,
            description=manifest_entry["column"]["description"],
        )
        exists = F.when(in_catalog, catalog_entry.isNotNull()).otherwise(
            manifest_entry.isNotNull()
        )
        return F.when(
            exists, make_struct(index=catalog_entry["column"]["index"], field=field)
        )

    fields_by_name = F.map_zip_with(
        wrap_columns("catalog"), wrap_columns("node"), build_field
    )
    return F.sort_array(F.array_compact(F.map_values(fields_by_name)))["field"]


def output_statistics() -> dict[str, Column]:
    """Return a node's `row_count` and `size_bytes` from the catalog, treating zero as unknown."""

    def parse_stat(name: str) -> Column:
        # Only JSON numbers cast to decimal, which holds a 64-bit count without losing precision.
        number = F.to_json(F.col("catalog.stats")[name]["value"]).try_cast(
            "decimal(38,18)"
        )
        return F.nullif(number, F.lit(0)).try_cast("bigint")

    bytes_per_unit = F.when(
        F.col("adapter") == "redshift", REDSHIFT_BLOCK_BYTES
    ).otherwise(1)
    return {
        "row_count": F.coalesce(*map(parse_stat, ROW_COUNT_STATS)),
        "size_bytes": F.try_multiply(
            F.coalesce(*map(parse_stat, SIZE_STATS)), bytes_per_unit
        ),
    }


def dataset_fields(nodes_df: DataFrame) -> DataFrame:
    """Return one row per column of each model and source, with its `origin` (catalog or manifest)."""
    origin = F.when(F.isnotnull("catalog"), "catalog").otherwise("manifest")
    return (
        nodes_df.filter(is_dataset())
        .select(*NODE_KEY, F.inline(fields()), origin.alias("origin"))
        .withColumnsRenamed({"name": "field_name", "type": "field_type"})
    )


def to_tables(nodes_df: DataFrame) -> dict[str, DataFrame]:
    """Normalize the artifacts into DataFrames keyed by table name."""
    manifest_df = nodes_df.dropna(subset="node")
    common_columns = [
        *NODE_KEY,
        "node.database",
        "node.schema",
        "node.name",
        "node.columns",
    ]
    timestamps = {
        name: parse_iso_timestamp(name) for name in ("started_at", "completed_at")
    }
    test_columns = alias_columns(
        test_name="node.test_metadata.name",
        column_name="node.test_metadata.kwargs.column_name",
    )
    columns_df = nodes_df.select(
        *NODE_KEY, F.explode("catalog.columns").alias("column_name", "column")
    )
    stats_df = nodes_df.select(
        *NODE_KEY, F.explode("catalog.stats").alias("stat", "entry")
    )
    return {
        "nodes": manifest_df.filter(~F.col("is_source")).select(
            *common_columns, "node.compiled_sql"
        ),
        "sources": manifest_df.filter("is_source").select(*common_columns),
        "parent_edges": nodes_df.select(
            *NODE_KEY, F.posexplode("parents").alias("position", "parent")
        ),
        "results": nodes_df.dropna(subset="result").select(
            *NODE_KEY, "result.status", "result.failures"
        ),
        "timings": nodes_df.select(*NODE_KEY, F.inline("result.timing")).withColumns(
            timestamps
        ),
        "test_metadata": manifest_df.select(*NODE_KEY, *test_columns).dropna(
            subset="test_name"
        ),
        "catalog_columns": columns_df.select(*NODE_KEY, "column_name", "column.*"),
        "catalog_stats": stats_df.select(
            *NODE_KEY, "stat", Json("entry.value").text.alias("value")
        ),
    }
