"""Column catalogues crawled from databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import make_struct

TABLE_KEY = ("data_source", "table_catalog", "table_schema", "table_name")


def collect_table_fields(db_columns_df: DataFrame) -> DataFrame:
    """Return one row per table, with its `field_count` and its (name, type) `fields` sorted by ordinal position.

    Repeated crawls are deduplicated first, so group size is bounded by the table's column count. If
    the caller does not use `fields`, the optimizer prunes that aggregation.
    """
    field = make_struct(
        position="ordinal_position",
        field=make_struct(name="column_name", type="udt_name"),
    )
    sorted_fields = F.sort_array(F.collect_list(field))["field"]
    distinct_df = db_columns_df.select(
        *TABLE_KEY, "column_name", "ordinal_position", "udt_name"
    ).distinct()
    return distinct_df.groupBy(*TABLE_KEY).agg(
        F.count("*").cast("int").alias("field_count"), sorted_fields.alias("fields")
    )
