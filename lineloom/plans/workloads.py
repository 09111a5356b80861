"""Typical workloads on a platform with lineage tracking: models, aggregates, table updates and file conversions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import finite, alias_columns, union_all
from lineloom.operators.expectations import Expectation, run_suite
from lineloom.session import job, resolve_output_folder, stage
from lineloom.sinks import text
from lineloom.sinks.files import (
    create_table,
    insert_new_rows,
    replace_table,
    overwrite_tables,
)
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sinks.partitioned_table import PartitionedTable
from lineloom.sources.tables import read_table

CHANNELS = ("A", "N", "R")


@job
def account_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and test the money received, money sent and balance models per account and currency."""
    folder = resolve_output_folder(spark, output_dir)
    keys = ["account_id", "currency"]
    accounts = read_table(spark, data_dir, "customer").select(
        *alias_columns(account_id="c_custkey")
    )
    totals = stage(
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderstatus").isin("F", "O") & F.isnotnull("o_orderpriority"))
        .groupBy(
            *alias_columns(
                account_id="o_custkey", currency="o_orderpriority", side="o_orderstatus"
            )
        )
        .agg(F.sum(_round_to_cents("o_totalprice")).alias("amount"))
        .join(accounts, "account_id", "semi")
    )
    models = overwrite_tables(
        folder,
        money_received=totals.filter(F.col("side") == "F").select(
            *keys, *alias_columns(received="amount")
        ),
        money_sent=totals.filter(F.col("side") == "O").select(
            *keys, *alias_columns(sent="amount")
        ),
    )
    balance = models["money_received"].join(models["money_sent"], keys, "full")
    balance = balance.withColumn(
        "balance", F.coalesce("received", F.lit(0)) - F.coalesce("sent", F.lit(0))
    )
    models |= overwrite_tables(folder, balance=balance)

    outcomes = [
        _run_not_null_tests(df).withColumn("model", F.lit(name))
        for name, df in models.items()
    ]
    replace_table(union_all(outcomes), f"{folder}/model_tests")
    amounts = [F.col(name).cast("double") for name in ("received", "sent", "balance")]
    return models["balance"].select(*keys, *amounts)


@job
def orders_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the order count and day of the week for each order timestamp into a summary table."""
    summary = (
        read_table(spark, data_dir, "orders")
        .groupBy(*alias_columns(order_placed_on="o_orderdate"))
        .agg(
            *alias_columns(
                iso_weekday=F.weekday("order_placed_on") + 1,
                sunday_weekday=F.dayofweek("order_placed_on"),
                orders_placed=F.count("*"),
            )
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/orders_by_weekday"
    create_table(spark, path, summary.schema)
    return insert_new_rows(summary, path, ["order_placed_on"])


@job
def yearly_growth_customers(
    spark: SparkSession, data_dir: str, year: int = 1999, top: int = 100
) -> DataFrame:
    """Find customers whose year-over-year spending grew faster in channel N than in A and R.

    Compares `year` with the following year and returns the first `top` customers by customer key.
    """
    year_starts = [
        _timestamp_literal(f"{year + offset:04}-01-01") for offset in range(3)
    ]
    order_date = F.col("o_orderdate")
    orders = (
        read_table(spark, data_dir, "orders")
        .filter((order_date >= year_starts[0]) & (order_date < year_starts[2]))
        .select(
            *alias_columns(
                l_orderkey="o_orderkey",
                c_custkey="o_custkey",
                is_later=order_date >= year_starts[1],
            )
        )
    )
    amount = finite(F.col("l_extendedprice") * (1 - F.col("l_discount")))
    order_totals = (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_orderkey")
        .agg(
            *[
                F.sum(F.when(F.col("l_returnflag") == channel, amount)).alias(channel)
                for channel in CHANNELS
            ]
        )
    )

    def compute_growth_ratio(channel: str) -> Column:
        previous, current = (
            F.sum(F.when(F.col("is_later") == is_later, F.col(channel)))
            for is_later in (False, True)
        )
        return F.when(previous > 0, current / previous).alias(
            f"growth_{channel.lower()}"
        )

    customer_growth = (
        order_totals.join(orders, "l_orderkey")
        .groupBy("c_custkey")
        .agg(*map(compute_growth_ratio, CHANNELS))
        .filter(
            (F.col("growth_n") > F.col("growth_a"))
            & (F.col("growth_n") > F.col("growth_r"))
        )
    )
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    return customers.join(customer_growth, "c_custkey").orderBy("c_custkey").limit(top)


@job
def heavy_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2000-01-01",
    max_orders: int = 1000,
    max_balance: int = 100_000,
) -> DataFrame:
    """Insert accounts whose orders after `since` exceed `max_orders` or `max_balance` into a review table."""
    flagged_accounts = (
        read_table(spark, data_dir, "orders")
        .filter(
            (F.col("o_orderdate") > _timestamp_literal(since))
            & F.isnotnull("o_custkey")
        )
        .groupBy(*alias_columns(account_id="o_custkey"))
        .agg(
            *alias_columns(
                order_count=F.count("*"), balance=F.sum(_round_to_cents("o_totalprice"))
            )
        )
        .filter((F.col("order_count") > max_orders) | (F.col("balance") > max_balance))
        .withColumn("balance", F.col("balance").cast("double"))
    )
    return insert_new_rows(
        flagged_accounts,
        f"{resolve_output_folder(spark, output_dir)}/accounts_to_review",
        ["account_id"],
    )


@job
def union_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the new, distinct (account, day) pairs from orders and events to a target table."""
    folder = resolve_output_folder(spark, output_dir)

    def read_days(table: str, account_col: str, time_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            *alias_columns(account_id=account_col, day=F.to_date(time_col))
        )

    sources = overwrite_tables(
        folder,
        order_days=read_days("orders", "o_custkey", "o_orderdate"),
        event_days=read_days("events", "user_id", "ts"),
    )
    account_days = sources["order_days"].unionByName(sources["event_days"]).distinct()
    create_table(spark, f"{folder}/account_days", account_days.schema)
    return insert_new_rows(account_days, f"{folder}/account_days", account_days.columns)


@job
def merge_last_updated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2000-01-01",
) -> DataFrame:
    """Write a table of order update times, then upsert each order's latest ship date."""
    target = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderstatus").isin("O", "F"))
        .select(
            *alias_columns(
                order_key="o_orderkey",
                last_updated_at="o_orderdate",
                action=F.lit("kept"),
            )
        )
    )
    updates = (
        read_table(spark, data_dir, "lineitem")
        .filter(F.col("l_shipdate") >= _timestamp_literal(since))
        .groupBy(*alias_columns(order_key="l_orderkey"))
        .agg(
            *alias_columns(
                last_updated_at=F.max("l_shipdate"), action=F.lit("inserted")
            )
        )
    )
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/order_updates",
        target.schema,
        ["order_key"],
    )
    table.replace(target)
    table.merge(updates, when_matched={"action": F.lit("updated")})
    return table.read()


@job
def update_delete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the orders table, then mark pending orders as urgent and delete old fulfilled orders."""
    orders = read_table(spark, data_dir, "orders")
    status = F.col("o_orderstatus")
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/current_orders",
        orders.schema,
        ["o_orderkey"],
    )
    table.replace(orders)
    table.update(status == "P", {"o_orderpriority": F.lit("1-URGENT")})
    table.delete(
        (status == "F") & (F.col("o_orderdate") < _timestamp_literal("1997-01-01"))
    )
    return table.read()


@job
def overwrite_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the events table, then overwrite partitions with high-value clicks and views and recent errors."""
    events = read_table(spark, data_dir, "events").select(
        "event_id", "ts", "user_id", "event_type", "value"
    )
    table = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/events_by_type",
        events.schema,
        "event_type",
    )
    table.replace(events)
    table.overwrite_present(
        events.filter(
            F.col("event_type").isin("click", "view") & (F.col("value") >= 50)
        )
    )
    table.overwrite_where(
        "error", events.filter(F.col("ts") >= _timestamp_literal("2024-01-15"))
    )
    return table.read()


@job
def line_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as text files, then write the occurrence count of each line as CSV."""
    folder = resolve_output_folder(spark, output_dir)
    text.write_texts(
        read_table(spark, data_dir, "documents"), "text", f"{folder}/texts"
    )
    counts = (
        text.read_lines(spark, f"{folder}/texts")
        .groupBy("line")
        .agg(F.count("*").alias("occurrences"))
    )
    text.write_csv(counts, f"{folder}/line_counts")
    return text.read_csv(
        spark, f"{folder}/line_counts", counts.schema, multi_line=False
    )


@job
def csv_range_to_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    above: int = 20,
    below: int = 65,
) -> DataFrame:
    """Write the parts as headerless CSV, then convert those within an exclusive size range to Parquet."""
    folder = resolve_output_folder(spark, output_dir)
    text.write_csv(
        read_table(spark, data_dir, "part").select("p_partkey", "p_name", "p_size"),
        f"{folder}/parts_csv",
    )
    parts = text.read_csv(
        spark, f"{folder}/parts_csv", "p_partkey bigint, p_name string, p_size int"
    )
    parts_in_range = parts.filter((F.col("p_size") > above) & (F.col("p_size") < below))
    return replace_table(parts_in_range, f"{folder}/parts_in_range")


def _run_not_null_tests(df: DataFrame) -> DataFrame:
    return run_suite(
        df, [Expectation("null_count", column, 0, 0) for column in df.columns]
    )


def _timestamp_literal(literal: str) -> Column:
    return F.lit(literal).cast("timestamp")


def _round_to_cents(amount: str) -> Column:
    """Round a finite amount to the nearest cent, as a decimal so that sums are exact in any order."""
    return finite(amount).cast("decimal(26,2)")
