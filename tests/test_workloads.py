"""Tests for the relational workloads, using datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest

from lineloom.plans import quality, workloads
from tests.compare import assert_rows_equal

OLD = datetime(1996, 1, 1)
SUNDAY = datetime(1999, 1, 3)
NEW = datetime(2000, 6, 1)
ORDERS = [
    (1, 1, "F", 10.125, OLD, "EUR"),
    (2, 1, "O", 4.0, SUNDAY, "EUR"),
    (3, 1, "P", 100_000.0, NEW, "EUR"),
    (4, 9, "O", 100_000.01, NEW, "EUR"),
    (5, 2, "F", float("nan"), None, "USD"),
]
EVENTS = [
    (1, NEW, 1, "click", 50.0),
    (2, NEW, 1, "click", 49.0),
    (3, None, 2, "view", 1.0),
    (4, NEW, 1, "error", 1.0),
    (5, None, None, None, None),
]


@pytest.fixture
def shop(tables):
    base_order_schema = "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp"
    tables.add("orders", ORDERS, f"{base_order_schema}, o_orderpriority string")
    tables.add(
        "customer",
        [(1, "Ann"), (2, None), (3, "No orders")],
        "c_custkey long, c_name string",
    )
    tables.add(
        "events",
        EVENTS,
        "event_id long, ts timestamp, user_id long, event_type string, value double",
    )
    lineitem_rows = [(2, flag, 10.0, 0.5, OLD) for flag in "ANR"] + [
        (3, flag, 10.0, 0.0, NEW) for flag in "ANNR"
    ]
    lineitem_schema = "l_orderkey long, l_returnflag string, l_extendedprice double, l_discount double, l_shipdate timestamp"
    tables.add("lineitem", [*lineitem_rows, (1, "A", None, 0.0, NEW)], lineitem_schema)
    return tables


def test_aggregates_and_joins(shop):
    expected_balances = [(1, "EUR", 10.13, 4.0, 6.13), (2, "USD", None, None, 0.0)]
    assert_rows_equal(shop.run(workloads.account_balances), expected_balances)
    expected_weekdays = [
        (OLD, 1, 2, 1),
        (SUNDAY, 7, 1, 1),
        (NEW, 4, 5, 2),
        (None, None, None, 1),
    ]
    assert_rows_equal(shop.run(workloads.orders_by_weekday), expected_weekdays)
    assert_rows_equal(
        shop.run(workloads.yearly_growth_customers), [(1, "Ann", 2.0, 4.0, 2.0)]
    )
    assert_rows_equal(shop.run(workloads.heavy_accounts), [(9, 1, 100_000.01)])
    expected_checks = [
        (table_name, 4, 2, 1, 100_014.125, False)
        for table_name in ("orders", "customer")
    ]
    assert_rows_equal(shop.run(quality.joined_table_check), expected_checks)


def test_append_merge_update_delete_and_overwrite(shop):
    expected_appended = [
        (1, date(1996, 1, 1)),
        (1, date(1999, 1, 3)),
        (1, NEW.date()),
        (9, NEW.date()),
        (2, None),
        (None, None),
    ]
    assert_rows_equal(shop.run(workloads.union_append), expected_appended)
    expected_merged = [
        (1, NEW, "updated"),
        (2, SUNDAY, "kept"),
        (3, NEW, "inserted"),
        (4, NEW, "kept"),
        (5, None, "kept"),
    ]
    assert_rows_equal(shop.run(workloads.merge_last_updated), expected_merged)
    assert_rows_equal(
        shop.run(workloads.update_delete_rows),
        [ORDERS[1], (*ORDERS[2][:5], "1-URGENT"), *ORDERS[3:]],
    )
    assert_rows_equal(
        shop.run(workloads.overwrite_partitions), [EVENTS[0], EVENTS[2], EVENTS[4]]
    )


def test_text_and_csv_round_trips(tables):
    tables.add(
        "documents",
        [(1, 'a,"b"\r\n x \ra,"b"\n\n'), (2, None), (3, " x ")],
        "doc_id long, text string",
    )
    assert_rows_equal(tables.run(workloads.line_counts), [('a,"b"', 2), (" x ", 2)])
    in_range_rows = [(1, "", 21), (2, None, 64), (3, ' é,\n"', 30)]
    tables.add(
        "part",
        [*in_range_rows, (4, "x", 20), (5, "x", 65), (6, "x", None)],
        "p_partkey long, p_name string, p_size int",
    )
    assert_rows_equal(tables.run(workloads.csv_range_to_parquet), in_range_rows)
