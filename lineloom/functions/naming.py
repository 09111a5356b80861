"""Dataset naming rules. Each rule produces a struct of `namespace` and `name`.

The namespace identifies the storage system, and the name identifies the dataset within it. Lineage
from different tools can be joined only if they all produce the same pair.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions import uris
from lineloom.functions.columns import (
    ColumnOrName,
    as_column,
    concat_ws_strict,
    let,
    null_if_empty,
    non_null_array,
    make_struct,
    translate,
)
from lineloom.functions.documents import json_root

FILE_SYSTEMS = r"\A(?:s3|gs|hdfs)://"

# Placeholder name for a relation that is a query rather than a table.
COMPLEX = "COMPLEX"

# Default ports of a Spark SQL endpoint, by connection method.
SPARK_PORTS = {"thrift": 10001, "http": 443, "odbc": 443}

_LOCATION = r"(?s)\A(?:([^:/]+):)?(?://([^/]*))?(.*)"


def dataset(namespace: ColumnOrName, name: ColumnOrName) -> Column:
    """Build a dataset identifier struct."""
    return make_struct(namespace=namespace, name=name)


def is_named(entry: Column) -> Column:
    """Check whether a struct's `namespace` and `name` are both non-null."""
    return entry["namespace"].isNotNull() & entry["name"].isNotNull()


def is_file_like(namespace: ColumnOrName) -> Column:
    """Check whether a namespace is a file system or an object store."""
    namespace = as_column(namespace)
    return (namespace == "file") | namespace.rlike(FILE_SYSTEMS)


def name_part(table_name: ColumnOrName, index_from_end: int) -> Column:
    """Extract the table (1), schema (2) or database (3) from a qualified name; null if that part is missing."""
    return F.try_element_at(F.split(table_name, r"\."), F.lit(-index_from_end))


def _strip_single_segment_slash(path: Column) -> Column:
    return F.regexp_replace(path, r"\A/(?=[^/]*\z)", "")


def location_dataset(location: ColumnOrName, is_file: Column | bool = False) -> Column:
    """Return the dataset identifier for a directory, or for a file's parent directory."""
    scheme, authority, path = (
        F.regexp_extract(location, _LOCATION, group) for group in (1, 2, 3)
    )
    dir_path = uris.strip_trailing_slashes(path)
    dir_path = F.when(
        F.lit(is_file), F.regexp_extract(dir_path, "(?s)(.*)/", 1)
    ).otherwise(dir_path)

    def build_identifier(dir_path: Column) -> Column:
        dir_path = F.when((dir_path == "") & path.startswith("/"), "/").otherwise(
            dir_path
        )
        remote = dataset(
            F.concat_ws("://", scheme, null_if_empty(authority)),
            _strip_single_segment_slash(dir_path),
        )
        return F.when(scheme == "", dataset(F.lit("file"), dir_path)).when(
            scheme != "", remote
        )

    return let(dir_path, build_identifier)


def table_location(warehouse: Column, database: Column, table: Column) -> Column:
    """Return the location of a managed table under the warehouse directory."""
    relative_path = F.when(database == "default", table).otherwise(
        concat_ws_strict(".db/", database, table)
    )
    return concat_ws_strict("/", uris.strip_trailing_slashes(warehouse), relative_path)


def metastore_dataset(
    metastore_uris: Column, database: Column, table: Column
) -> Column:
    """Return a Hive table's identifier, deriving the namespace from the first metastore URI."""
    address = F.regexp_extract(metastore_uris, r"\A[^,/]*//(?:[^,/]*@)?([^,/?#]*)", 1)
    return dataset(
        F.concat(F.lit("hive://"), null_if_empty(address)),
        concat_ws_strict(".", database, table),
    )


def topic_datasets(options: Column) -> Column:
    """Return identifiers for the topics in Kafka connector options, namespaced by the first bootstrap server."""
    server = F.substring_index(options["kafka.bootstrap.servers"], ",", 1)
    namespace = F.concat_ws("", F.lit("kafka://"), F.substring_index(server, "://", -1))
    assigned_topics = F.coalesce(
        F.map_keys(json_root(options["assign"]).members), F.array()
    )
    topics = F.concat(
        non_null_array(options["subscribe"], options["topic"]), assigned_topics
    )
    return F.transform(topics, lambda topic: dataset(namespace, topic))


def jdbc_dataset(options: Column, database: Column, table: Column) -> Column:
    """Return a JDBC table's identifier, using its URL without credentials as the namespace."""
    catalog_table_name = F.when(table.isNotNull(), F.concat_ws(".", database, table))
    name = F.coalesce(catalog_table_name, options["dbtable"], F.lit(COMPLEX))
    return dataset(uris.clean_jdbc_url(options["url"]), name)


def sql_warehouse_dataset(options: Column) -> Column:
    """Return a SQL Server warehouse table's identifier, namespaced by only the server and database in its URL."""
    url, table = options["url"], options["dbtable"]
    server, database = (
        F.when(url.contains(prefix), F.regexp_extract(url, f"{prefix}([^;]*)", 1))
        for prefix in ("jdbc:", "database=")
    )
    is_quoted = table.startswith('"') & table.endswith('"')
    table = F.when(is_quoted, F.replace(table, F.lit('"'))).otherwise(table)
    return dataset(
        F.concat(server, F.lit(";database="), database, F.lit(";")),
        F.when(table.startswith("("), COMPLEX).otherwise(table),
    )


def profile_namespace(profile: Column) -> Column:
    """Return the warehouse namespace for a build tool's profile, or null if the warehouse is unsupported."""
    adapter = F.lower(profile["type"])
    host = profile["host"]
    port = profile["port"]
    default_port = translate(profile["method"], SPARK_PORTS)
    spark_port = F.when(default_port.isNotNull(), F.coalesce(port, default_port))
    authority = (
        F.when(adapter == "snowflake", profile["account"])
        .when(adapter == "redshift", concat_ws_strict(":", host, port.cast("string")))
        .when(
            adapter == "spark", concat_ws_strict(":", host, spark_port.cast("string"))
        )
    )
    return F.when(adapter == "bigquery", adapter).otherwise(
        concat_ws_strict("://", adapter, authority)
    )


def canonical_dataset(namespace: ColumnOrName, name: ColumnOrName) -> Column:
    """Normalize a producer-specific namespace and name to the canonical dataset identifier."""
    namespace, name = as_column(namespace), as_column(name)

    def resolve_namespace(uri_prefix: Column) -> Column:
        resolved_ns = F.coalesce(null_if_empty(uri_prefix), namespace)
        resolved_ns = F.regexp_replace(resolved_ns, r"\Apostgresql://", "postgres://")
        return dataset(
            F.regexp_replace(resolved_ns, "(?s)://.*@", "://"),
            F.substr(name, F.length(uri_prefix) + 1),
        )

    def normalize_name(identifier: Column) -> Column:
        resolved_ns = identifier["namespace"]
        local_name = identifier["name"]
        return dataset(
            resolved_ns,
            F.when(resolved_ns.startswith("snowflake://"), F.upper(local_name))
            .when(
                resolved_ns.rlike(FILE_SYSTEMS),
                _strip_single_segment_slash(uris.strip_trailing_slashes(local_name)),
            )
            .otherwise(local_name),
        )

    return let(
        let(F.regexp_extract(name, rf"\A{uris.SCHEME}://[^/]*", 0), resolve_namespace),
        normalize_name,
    )


def dataset_uri(namespace: ColumnOrName, name: ColumnOrName) -> Column:
    """Combine a namespace and name into a single URI."""
    namespace = as_column(namespace)
    name = as_column(name)
    separator = (
        F.when(~namespace.contains("://"), ":")
        .when(name.startswith("/"), "")
        .otherwise("/")
    )
    return F.concat(namespace, separator, name)


def dataset_from_uri(uri: ColumnOrName) -> Column:
    """Parse a URI produced by `dataset_uri` into its canonical dataset identifier."""
    namespace_pattern = rf"\A(?:({uris.SCHEME}://[^/]*)|({uris.SCHEME}):)"
    scheme_and_authority = F.regexp_extract(uri, namespace_pattern, 1)
    name = F.regexp_replace(uri, namespace_pattern, "")
    return F.when(
        scheme_and_authority != "",
        dataset(scheme_and_authority, _strip_single_segment_slash(name)),
    ).when(
        as_column(uri).rlike(namespace_pattern),
        dataset(F.regexp_extract(uri, namespace_pattern, 2), name),
    )
