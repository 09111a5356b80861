"""Tests for extracting table references and lineage from SQL."""

import pytest
from pyspark.sql import functions as F

from lineloom.functions.sql_text import extract_sql_tables, extract_statement_lineage
from lineloom.plans import databases
from tests import brute_force
from tests.builders import at, evaluate_expression
from tests.compare import assert_rows_equal

# Maps SQL text to its expected (input tables, output tables).
PARSEABLE_SQL_CASES = {
    "": ("", ""),
    "select 1": ("", ""),
    "SELECT * FROM Sales.Items": ("Sales.Items", ""),
    "select*from\n\ta;": ("a", ""),
    "select * from a x, b AS y, c.d where x.k in (1, 2) order by k, l": ("a b c.d", ""),
    "select * from a left outer join b on a.k = b.k, c cross join d": ("a b c d", ""),
    "select * from (select * from a) x, b join (select 1 from c) y using (k)": (
        "a b c",
        "",
    ),
    "select * from (a join b on a.k = b.k)": ("a b", ""),
    "select (select max(k) from a), f(g((select 1 from b))) from c": ("a b c", ""),
    "select k into copy from a": ("a", "copy"),
    "insert into t(k, l) select k, l from a union all select k, l from b": ("a b", "t"),
    "insert into t values (1), (2)": ("", "t"),
    "insert into table t select * from t": ("t", "t"),
    "drop table t; insert into t select * from a; insert into u select * from t": (
        "a t",
        "t u",
    ),
    "select * from `my-project`.`set`.`a`, `my-project.set.b`": (
        "my-project.set.a my-project.set.b",
        "",
    ),
    "insert into`t`select * from`p.d.t`join`b`on true": ("b p.d.t", "t"),
    "select * from (a)": ("a", ""),
    "select * from (a, b) join (c, d) on true": ("a b c d", ""),
    "select * from x, ((a y, (select 1 from b) z), (c))": ("a b c x", ""),
    "select k, (l), extract(year from (m)) from (values (1), (2)) v, a join b using (n)": (
        "a b",
        "",
    ),
    "select * from data-values-prod.s.t, set-1.s.t, my-join-x.s.t": (
        "data-values-prod.s.t my-join-x.s.t set-1.s.t",
        "",
    ),
    "select " + "(select 1 from a), " * 16_000 + "1": ("a", ""),
    "select * from größe.表": ("größe.表", ""),
    "select `from`, a.from, from_date from a": ("a", ""),
    "select 1 -- from a\nfrom b /* join c\n */": ("b", ""),
    "-- it's a note\nselect 'from a; join b', 'it''s -- into c' from d": ("d", ""),
    "select 'c:\\' from a where k = 'from b'": ("a", ""),
    "select $$ from a $$ from b": ("b", ""),
    "select extract(year from day), trim(both 'x' from name) from a": ("a", ""),
    "select * from a where k is distinct from l or k IS NOT DISTINCT FROM m": ("a", ""),
    "select * from unnest(list), a join generate_series(1, 3) g on true": ("a", ""),
    "select * from unnest(list) as e with offset as o, a join b on a.k && array[x, y], c": (
        "a b c",
        "",
    ),
    'select "from" from "My Schema"."T, from x"': ('"My Schema"."T, from x"', ""),
    "update t set k = 1, l = 2 from a, s.values": ("a s.values", ""),
    "insert into t select * from a on conflict (k) do update set k = 1, l = 2": (
        "a",
        "t",
    ),
    "create table t with (fillfactor = 70) as select * from a with (nolock), b": (
        "a b",
        "",
    ),
    "with x as (select * from a), y (k) as (select * from x) select * from y, b": (
        "a b",
        "",
    ),
    "with recursive x as (select 1 from a union select 1 from x) insert into t select * from x": (
        "a",
        "t",
    ),
    "with x as (select 1) select * from X, s.x": ("X s.x", ""),
    "select * from (with x as (select 1 from a) select * from x) y": ("a", ""),
    "select cast(k as timestamp with time zone) from a": ("a", ""),
    "select * from " + "(select * from " * 300 + "a" + ") x" * 300: ("a", ""),
    "select * from a where k in ("
    + "'from b', " * 20_000
    + "0) union select * from z": ("a z", ""),
}

UNPARSEABLE_SQL_CASES = {
    None: "no_text",
    "with x (select * from a) select * from x": "with_name_without_as",
    "with x as (select 1), y (select 2) select * from y": "with_name_without_as",
    "select * from a join server.db.schema.t on true": "too_many_name_parts",
}


@pytest.fixture(scope="module")
def found(spark) -> dict:
    queries = [*PARSEABLE_SQL_CASES, *UNPARSEABLE_SQL_CASES]
    return dict(
        zip(queries, evaluate_expression(spark, extract_sql_tables("text"), queries))
    )


@pytest.mark.parametrize("text", PARSEABLE_SQL_CASES, ids=lambda text: text[:50])
def test_extracts_tables_from_parseable_sql(found, text):
    inputs, outputs = (
        " ".join(sorted(found[text][role])) for role in ("inputs", "outputs")
    )
    assert (inputs, outputs, found[text]["error"]) == (*PARSEABLE_SQL_CASES[text], None)


@pytest.mark.parametrize("text", UNPARSEABLE_SQL_CASES)
def test_unparseable_sql_returns_error_and_no_tables(found, text):
    assert found[text] == {
        "inputs": [],
        "outputs": [],
        "error": UNPARSEABLE_SQL_CASES[text],
    }


@pytest.mark.parametrize(
    ("schema", "inputs"),
    [("s", ["s.a", "t.b"]), ("", ["a", "t.b"]), (None, ["a", "t.b"])],
)
def test_default_schema_applies_only_to_unqualified_names(spark, schema, inputs):
    tables = extract_sql_tables("text", F.lit(schema).cast("string"))
    assert evaluate_expression(spark, tables["inputs"], ["select * from a, t.b"]) == [
        inputs
    ]


def test_lineage_links_inputs_only_to_target_of_same_statement(spark):
    expected_edges = {
        "insert into t select * from a; insert into u select * from b": "a>t b>u",
        "delete from t; truncate table t; insert into t select * from a": "a>t",
        "CREATE OR REPLACE VIEW v AS WITH c AS (SELECT * FROM a) SELECT * FROM c; select * into t from c": "a>v c>t",
        "create table if not exists`s`.t as (select * from a join b using (k)); create table u (k int)": "a>s.t b>s.t",
        "insert overwrite table t partition (d = 1) select * from a; insert overwrite u select * from t": "a>t t>u",
        "insert overwrite directory '/x' select * from a": "",
        "merge into t as x using a y on x.k = y.k when matched then update set k = 1, l = 2": "a>t",
        "merge t using (select * from a join b using (k)) s on true when not matched then insert row": "a>t b>t",
        "update t set k = (select max(k) from a), l = 2 from b where true; update u set k = 1": "a>t b>t",
        "select ';' from a for update; -- insert into t select * from a": "",
        "insert into t select * from a.b.c.d; insert into u select * from a": "a>u",
    }
    for (text, expected), statements in zip(
        expected_edges.items(),
        evaluate_expression(
            spark, extract_statement_lineage("text"), list(expected_edges)
        ),
    ):
        actual_edges = [
            f"{source}>{target}"
            for statement in statements
            for source in statement["inputs"]
            for target in statement["outputs"]
        ]
        assert " ".join(sorted(actual_edges)) == expected, text


@pytest.fixture
def history(tables):
    insert_query = (
        1,
        at(1),
        "db",
        "ann",
        "s",
        "insert into t select * from a join s.a on true join b on true",
    )
    queries = [
        insert_query,
        insert_query,
        (2, at(2), "db", None, None, "SELECT * INTO s.t FROM s.a"),
        (3, at(3), "other", "bo", "", "select * from d.s.a"),
        (4, at(4), "db", "bo", "s", None),
        (5, at(5), "db", "bo", "s", "with x (select 1) select * from a"),
        (6, at(6), "db", "bo", "s", "commit"),
    ]
    tables.add("query_log", queries)
    return tables


@pytest.mark.parametrize(
    "name", ["query_log_lineage", "query_table_flows", "table_usage"]
)
def test_query_log_jobs_match_python_reference_on_edge_cases(history, name):
    expected = list(
        getattr(brute_force, name)(brute_force.InputTables(history.data_dir))
    )
    assert expected
    assert_rows_equal(history.run(getattr(databases, name)), expected)


def test_unparseable_queries_are_quarantined_with_sql_text(history):
    history.run(databases.query_log_lineage)
    assert_rows_equal(
        history.stored("unreadable_queries"),
        [
            (4, None, "no_text"),
            (5, "with x (select 1) select * from a", "with_name_without_as"),
        ],
    )
