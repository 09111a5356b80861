"""Test dataset naming and URI handling. All usernames, passwords and keys are dummy test values."""

from pyspark.sql import functions as F

from lineloom.functions import naming, uris
from lineloom.functions.ids import is_uuid, snake_case, stable_uuid
from lineloom.operators.name_audit import find_naming_violations
from tests.builders import evaluate_expression, make_dataframe


def assert_cases(spark, expression, cases: dict) -> None:
    values = evaluate_expression(spark, expression, list(cases))
    assert (
        dict(
            zip(
                cases,
                [
                    tuple(value.values()) if isinstance(value, dict) else value
                    for value in values
                ],
            )
        )
        == cases
    )


def evaluate_on_identities(spark, expression, identities) -> list:
    return [
        row[0]
        for row in make_dataframe(spark, "namespace string, name string", identities)
        .select(expression)
        .collect()
    ]


def test_parses_directory_locations_into_namespace_and_path(spark):
    cases = {
        "/data/x/": ("file", "/data/x"),
        "data/x": ("file", "data/x"),
        "/": ("file", "/"),
        "file:///data/x": ("file", "/data/x"),
        "s3://bucket/x": ("s3://bucket", "x"),
        "s3://bucket/x/y//": ("s3://bucket", "/x/y"),
        "hdfs://Node:8020/données/a b%20c": ("hdfs://Node:8020", "/données/a b%20c"),
        "/logs/12:00/x": ("file", "/logs/12:00/x"),
        None: None,
    }
    assert_cases(spark, naming.location_dataset("text"), cases)


def test_file_locations_resolve_to_parent_directory(spark):
    cases = {
        "s3://bucket/x/part-0": ("s3://bucket", "x"),
        "/part-0": ("file", "/"),
        "x/part-0/": ("file", "x"),
    }
    assert_cases(spark, naming.location_dataset("text", is_file=True), cases)


def test_canonicalization_resolves_aliases_and_is_idempotent(spark):
    cases = {
        ("postgresql://ann@x@db:5432", "d.s.T"): ("postgres://db:5432", "d.s.T"),
        ("snowflake://acct", "d.s.t"): ("snowflake://acct", "D.S.T"),
        ("s3.bucket", "s3://bucket/x/"): ("s3://bucket", "x"),
        ("gs://bucket", "/x/y/"): ("gs://bucket", "/x/y"),
        ("file", "/x/"): ("file", "/x/"),
        ("bigquery", "p.d.t"): ("bigquery", "p.d.t"),
    }
    canonical = list(cases.values())
    assert (
        evaluate_on_identities(
            spark, naming.canonical_dataset("namespace", "name"), [*cases, *canonical]
        )
        == canonical * 2
    )
    round_trip = naming.dataset_from_uri(naming.dataset_uri("namespace", "name"))
    assert evaluate_on_identities(spark, round_trip, canonical) == canonical


def test_detects_naming_convention_violations(spark):
    cases = {
        ("postgres://db:5432", "d.s.t"): [],
        ("hdfs://workspace", "/x"): [],
        ("postgres://db", "s.t"): ["bad_authority", "bad_name"],
        ("postgresql://ann@db:5432", "d.s.t"): ["unknown_scheme", "user_in_namespace"],
        ("snowflake://acct", "D.s.T"): ["not_upper_case"],
        ("s3://bucket", "s3://bucket/x/"): ["uri_as_name", "bad_name"],
    }
    assert evaluate_on_identities(
        spark, find_naming_violations(F.col("namespace"), F.col("name")), list(cases)
    ) == list(cases.values())


def test_derives_warehouse_namespace_from_profile(spark):
    cases = {
        '{"type": "Snowflake", "account": "acct"}': "snowflake://acct",
        '{"type": "bigquery"}': "bigquery",
        '{"type": "redshift", "host": "h", "port": 5439}': "redshift://h:5439",
        '{"type": "redshift", "host": "h"}': None,
        '{"type": "spark", "host": "h", "method": "thrift"}': "spark://h:10001",
        '{"type": "spark", "host": "h", "method": "odbc", "port": 8443}': "spark://h:8443",
        '{"type": "spark", "host": "h", "method": "session", "port": 1}': None,
        '{"type": "sqlite"}': None,
        None: None,
    }
    profile = F.from_json(
        "text", "type string, account string, host string, port int, method string"
    )
    assert_cases(spark, naming.profile_namespace(profile), cases)


def test_strips_credentials_from_jdbc_urls(spark):
    cases = {
        "jdbc:postgresql://db:5432/shop": "postgresql://db:5432/shop",
        "jdbc:postgresql://db/shop?user=ann&ssl=true&PASSWORD=made-up": "postgresql://db/shop?ssl=true&",
        "jdbc:mysql://ann:madeup@one,bo:madeup@two/shop": "mysql://one,two/shop",
        "jdbc:oracle:thin:ann/madeup@db:1521:shop": "oracle:thin:@db:1521:shop",
        "jdbc:sqlserver://db;username=ann;password=made-up": "sqlserver://db;",
        "postgres://db/shop": None,
    }
    assert_cases(spark, uris.clean_jdbc_url("text"), cases)


def test_strips_credentials_from_connection_uris_idempotently(spark):
    cases = {
        "PostgreSQL://ann:made@up@DB:5432/Shop": "postgres://db:5432/Shop",
        "aws://h?aws_secret_access_key=made-up&empty=&bare#part": "aws://h#part",
        "snowflake://h/d?extra__snowflake__role=r&extra__snowflake__account=a&x=%20": (
            "snowflake://h/d?extra__snowflake__account=a&x=%20"
        ),
        "postgres://[::1]:5432/d": "postgres://[::1]:5432/d",
        "host=db password=made-up": None,
    }
    assert_cases(
        spark,
        uris.clean_connection_uri("text"),
        cases | {clean_uri: clean_uri for clean_uri in cases.values()},
    )


def test_converts_git_remotes_to_https_urls(spark):
    cases = {
        "git@git.example:team/repo.git": "https://git.example/team/repo",
        "https://git.example/team/repo.git.git": "https://git.example/team/repo.git",
        "ftp://git.example/repo": None,
        "": None,
    }
    assert_cases(spark, uris.https_repository("text"), cases)


def test_snake_case(spark):
    cases = {
        "AppendData": "append_data",
        "nightlyETLJob": "nightly_etl_job",
        "Daily report-v2": "daily_report_v2",
    }
    assert_cases(spark, snake_case("text"), cases)


def test_run_ids_are_deterministic_uuids(spark):
    first_id, other_id, repeated_id = evaluate_expression(
        spark, stable_uuid("run", "text"), ["a", "b", "a"]
    )
    assert first_id == repeated_id != other_id
    assert evaluate_expression(
        spark, is_uuid("text"), [first_id, other_id.upper(), f"{first_id}\n", ""]
    ) == [True, True, False, False]
