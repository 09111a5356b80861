"""Extract table-level lineage and usage from a database's query history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct, with_computed_columns
from lineloom.functions.naming import name_part
from lineloom.functions.sql_text import extract_sql_tables, extract_statement_lineage
from lineloom.operators.events import ROLES
from lineloom.operators.lineage import build_lineage_edges
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage


def with_parsed_tables(queries: DataFrame, default_schema: Column) -> DataFrame:
    """Add a `tables` column with the inputs, outputs or error that `extract_sql_tables` returns for `sql_text`."""
    return with_computed_columns(
        queries, tables=extract_sql_tables("sql_text", default_schema)
    )


def explode_table_references(parsed: DataFrame, *columns: str) -> DataFrame:
    """Explode `with_parsed_tables` output into one row per table reference, with `columns`, `role` and `table_name`."""
    tables_by_role = F.array(
        *[make_struct(role=F.lit(role), names=f"tables.{role}s") for role in ROLES]
    )
    return parsed.select(*columns, F.inline(tables_by_role)).select(
        *columns, "role", F.explode("names").alias("table_name")
    )


def unreadable(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the `with_parsed_tables` rows that failed to parse, with their SQL text and the failure `reason`."""
    with_reason = parsed.select(
        *columns, "sql_text", F.col("tables.error").alias("reason")
    )
    return with_reason.dropna(subset="reason")


def build_table_edges(query_log: DataFrame) -> DataFrame:
    """Build per-database table lineage edges from each statement, with query count, user count and last-seen time."""
    query = F.struct("query_id", "user_name", "executed_at").alias("query")
    statements = F.posexplode(
        extract_statement_lineage("sql_text", F.col("default_schema"))
    ).alias("statement", "tables")
    statement_key = ["query", "statement"]
    table_refs = explode_table_references(
        query_log.select(query, "data_source", statements),
        *statement_key,
        "data_source",
    )
    datasets = table_refs.select(
        *statement_key,
        "role",
        *alias_columns(namespace="data_source", name="table_name"),
    )
    edge_columns = {
        "data_source": "source_namespace",
        "source_table": "source_name",
        "target_table": "target_name",
    }
    metrics = alias_columns(
        queries=F.count("*"),
        users=F.count_distinct("query.user_name"),
        last_seen=F.max("query.executed_at"),
    )
    distinct_query_edges = (
        build_lineage_edges(stage(datasets.distinct()), statement_key)
        .select(*alias_columns(**edge_columns), "query")
        .distinct()
    )
    return distinct_query_edges.groupBy(*edge_columns).agg(*metrics)


def summarize_table_usage(query_log: DataFrame) -> DataFrame:
    """Return each table's read, write and user counts, last-used time and rank by reads."""
    parsed = with_parsed_tables(query_log, F.col("default_schema"))
    table_refs = explode_table_references(
        parsed, "query_id", "data_source", "user_name", "executed_at"
    ).distinct()
    metrics = {
        "reads": F.count_if(F.col("role") == "input"),
        "writes": F.count_if(F.col("role") == "output"),
        "users": F.count_distinct("user_name"),
        "last_used": F.max("executed_at"),
    }
    table_usage = stage(
        table_refs.groupBy("data_source", "table_name").agg(*alias_columns(**metrics))
    )
    # Rank over distinct read counts to keep the window small: n references yield at most sqrt(2n) + 1 values.
    rank_window = Window.partitionBy("data_source").orderBy(F.desc("reads"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        table_usage.groupBy("data_source", "reads")
        .count()
        .withColumn("read_rank", rank)
    )
    name_parts = alias_columns(
        database_name=name_part("table_name", 3),
        schema_name=name_part("table_name", 2),
        bare_name=name_part("table_name", 1),
    )
    return skew_aware_lookup_join(table_usage, ranks, ["data_source", "reads"]).select(
        "data_source", "table_name", *name_parts, *metrics, "read_rank"
    )
