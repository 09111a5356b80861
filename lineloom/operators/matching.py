"""Compare received event documents with expected documents.

Expected documents are partial: actual objects may have extra keys, named list elements may
appear in any order, and placeholders match values that vary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import first_matching_label, alias_columns
from lineloom.functions.documents import document, with_parsed_json
from lineloom.functions.json_leaves import leaf_columns, leaves
from lineloom.functions.json_matching import differences
from lineloom.operators.ordered import running_sum, with_running_aggregates
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage

# Keys whose values change between runs of the same job.
VOLATILE_KEYS = ("runId", "producer")


def flatten(df: DataFrame, key_column: str, json_column: str) -> DataFrame:
    """Flatten each JSON object to one row per leaf. Paths identify list elements by name where possible."""
    return df.select(key_column, F.inline(leaves(json_column))).select(
        key_column, "path", *leaf_columns("value")
    )


def match_by_job(
    expected: DataFrame, inbox: DataFrame, ignored_keys: tuple[str, ...] = VOLATILE_KEYS
) -> DataFrame:
    """Compare each expected document with the first received event of the same type and job."""
    first_events = (
        _extract_headers(inbox)
        .groupBy("event_type", "job_name")
        .agg(F.min("inbox_id").alias("inbox_id"))
    )
    expected_events = _parse_expected_events(expected).withColumn(
        "job_name", F.col("named_job")
    )
    return _compare_pairs(
        skew_aware_lookup_join(
            expected_events, first_events, ["event_type", "job_name"], "left"
        ),
        inbox,
        ignored_keys,
    )


def match_in_order(
    expected: DataFrame, inbox: DataFrame, ignored_keys: tuple[str, ...] = VOLATILE_KEYS
) -> DataFrame:
    """Compare each expected document with the event at the same position in its job's received events."""
    received_events = stage(
        skew_aware_lookup_join(
            _extract_headers(inbox),
            expected.select("job_name").distinct(),
            ["job_name"],
            "semi",
        )
    )
    numbered_events = with_running_aggregates(
        received_events, ["job_name"], ["inbox_id"], number=running_sum(F.lit(1))
    ).select(
        "job_name",
        "inbox_id",
        *alias_columns(
            event_pos=(F.col("number") - 1).try_cast("int"), sent_type="event_type"
        )
    )
    pairs = skew_aware_lookup_join(
        _parse_expected_events(expected),
        numbered_events,
        ["job_name", "event_pos"],
        "left",
    )
    is_out_of_order = ~F.col("event_type").eqNullSafe(F.col("sent_type"))
    return _compare_pairs(pairs, inbox, ignored_keys, ("wrong_order", is_out_of_order))


def build_difference_report(match_results: DataFrame) -> DataFrame:
    """Return one row per differing `path` of each compared pair, with the `expected` and `actual` JSON."""
    return match_results.select("expected_id", "inbox_id", F.inline("differences"))


def _extract_headers(inbox: DataFrame) -> DataFrame:
    """Extract the event type and job name so events can be paired without shuffling payloads."""
    event = document("event")
    headers = alias_columns(
        event_type=event["eventType"].raw, job_name=event["job"]["name"].text
    )
    parsed = with_parsed_json(inbox, event="payload").select("inbox_id", *headers)
    return parsed.dropna(subset="job_name").replace("null", None, "event_type")


def _parse_expected_events(expected: DataFrame) -> DataFrame:
    event = document("event")
    headers = alias_columns(
        readable=event.is_object,
        event_type=F.nullif(event["eventType"].raw, F.lit("null")),
        named_job=event["job"]["name"].text,
    )
    return with_parsed_json(expected, event="document").select(
        *expected.columns, *headers
    )


def _compare_pairs(
    pairs: DataFrame,
    inbox: DataFrame,
    ignored_keys: tuple[str, ...],
    *extra_checks: tuple[str, Column]
) -> DataFrame:
    failure_reason = first_matching_label(
        [
            ("invalid", ~F.col("readable")),
            ("missing", F.isnull("inbox_id")),
            *extra_checks,
        ]
    )
    diffs = differences(
        F.when(failure_reason.isNull(), F.col("document")),
        F.col("payload"),
        ignored_keys,
    )
    outcome = F.coalesce(
        failure_reason,
        F.when(F.size("differences") == 0, "match").otherwise("mismatch"),
    )
    # Salt unmatched rows to avoid skew on the null join key.
    salted_pairs = pairs.withColumn(
        "lot", F.when(F.isnull("inbox_id"), F.col("expected_id")).otherwise(0)
    )
    payloads = inbox.select("inbox_id", "payload", F.lit(0).cast("bigint").alias("lot"))
    return (
        skew_aware_lookup_join(salted_pairs, payloads, ["inbox_id", "lot"], "left")
        .withColumn("differences", diffs)
        .select(
            "expected_id",
            "job_name",
            "event_pos",
            "inbox_id",
            outcome.alias("outcome"),
            "differences",
        )
    )
