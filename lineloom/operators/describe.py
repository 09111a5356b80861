"""Dataset metadata for stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.functions import facets
from lineloom.functions.columns import alias_columns, make_struct
from lineloom.functions.naming import location_dataset


def schema_fields(schema: StructType) -> Column:
    """Convert a Spark schema's top-level columns to an array of (name, type) structs with simple type names."""
    types = {
        field.name: field.dataType.typeName().removesuffix("_ntz") for field in schema
    }
    return F.array(
        *[
            make_struct(name=F.lit(name), type=F.lit(type_name))
            for name, type_name in types.items()
        ]
    )


def dataset_identity_columns(path: str) -> list[Column]:
    """Return the `namespace` and `name` columns for the dataset stored at `path`."""
    identity = location_dataset(F.lit(path))
    return alias_columns(namespace=identity["namespace"], name=identity["name"])


def stored_size(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the total `size_bytes` of a table's data files, using only the file listing."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))


def describe_stored_dataset(df: DataFrame, path: str) -> DataFrame:
    """Return one row with the dataset key, `fields`, size and `facets` of the table read from `path`."""
    dataset_facets = {
        "schema": facets.schema("fields"),
        "dataSource": facets.data_source("namespace"),
        "stats": facets.output_statistics("row_count", "size_bytes"),
    }
    size_bytes = stored_size(df.sparkSession, path).scalar().alias("size_bytes")
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            *dataset_identity_columns(path),
            schema_fields(df.schema).alias("fields"),
            "row_count",
            size_bytes
        )
        .withColumn("facets", facets.facet_map(dataset_facets))
    )
