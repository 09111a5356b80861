"""Jobs that ingest events into the event table, validate them, and export them."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    size_or_zero,
    alias_columns,
    with_computed_columns,
)
from lineloom.operators import events, matching
from lineloom.operators.skew import transform_with_hot_key_split, skew_aware_lookup_join
from lineloom.session import job, resolve_output_folder, run_concurrently, stage
from lineloom.sinks.files import (
    EVENT_DATE,
    partition_by_event_date,
    insert_into,
    read_table_or_empty,
    replace_table,
)
from lineloom.sources import inbox
from lineloom.sources.tables import SCHEMAS, read_table, spread


def store_payloads(
    payloads_df: DataFrame, events_path: str, quarantine_path: str
) -> None:
    """Validate inbox rows and overwrite the event and quarantine tables with the results."""
    validated_df = inbox.validate_payloads(payloads_df).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        replace_table(
            partition_by_event_date(inbox.get_accepted_events(validated_df)),
            events_path,
            [EVENT_DATE],
        )
        replace_table(
            inbox.get_rejected_payloads(validated_df).hint("rebalance"), quarantine_path
        )
    finally:
        validated_df.unpersist()


def append_load(payloads_df: DataFrame, output_dir: str, load_no: int) -> DataFrame:
    """Append inbox rows to `events` and `quarantine`, skipping ids already in either; existing rows never change.

    Ids must be unique within a load, and only ids are read from earlier loads. Rerun an interrupted
    load to complete it. Returns the ingestion status of every payload loaded so far.
    """
    spark = payloads_df.sparkSession
    # Corrupt log lines have no id, so deduplicate them by payload hash.
    dedup_key = F.struct(
        "inbox_id", F.when(F.isnull("inbox_id"), F.md5("payload")).alias("digest")
    ).alias("key")
    events_df, quarantine_df = _read_output_tables(spark, output_dir)
    existing_df = quarantine_df.unionByName(
        events_df.select(*alias_columns(inbox_id="event_id")), allowMissingColumns=True
    )
    new_payloads_df = payloads_df.select(*inbox.INBOX_COLUMNS, dedup_key).join(
        existing_df.select(dedup_key), "key", "anti"
    )
    validated_df = stage(inbox.validate_payloads(new_payloads_df))
    load_columns = {"load_no": F.lit(load_no)}
    accepted_df = inbox.get_accepted_events(validated_df)
    rejected_df = inbox.get_rejected_payloads(validated_df)
    run_concurrently(
        spark,
        [
            lambda: insert_into(
                partition_by_event_date(accepted_df.withColumns(load_columns)),
                f"{output_dir}/events",
                [EVENT_DATE],
            ),
            lambda: insert_into(
                rejected_df.withColumns(load_columns).hint("rebalance"),
                f"{output_dir}/quarantine",
            ),
        ],
    )
    return _read_outcomes(spark, output_dir)


@job
def ingest_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    bare: bool = False,
    load_no: int | None = None,
) -> DataFrame:
    """Ingest a gateway text log, or one event per line if `bare` is set, into `events` and `quarantine`.

    Earlier loads are preserved, and requests already ingested are skipped. Bare lines have no id to
    deduplicate on, so resume an interrupted bare load by passing the same `load_no`; the default is the next
    load number. Returns the ingestion status of every payload loaded so far, read back from both tables.
    """
    if load_no is None:
        load_no = (
            _read_outcomes(spark, output_dir).agg(F.max("load_no")).first()[0] or 0
        ) + 1
    payloads_df = (
        inbox.read_event_lines(spark, input_path, load_no)
        if bare
        else inbox.read_gateway_log(spark, input_path)
    )
    return append_load(payloads_df, output_dir, load_no)


@job
def ingest_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the inbox as a text log, and load that log into a validated event table.

    Reads `event_inbox` and writes `gateway_log`, `events` (partitioned by event date) and `quarantine`. Returns
    one row per payload indicating whether it was accepted, so that every request can be accounted for.
    """
    output_root = resolve_output_folder(spark, output_dir)
    inbox.write_gateway_log(_read_inbox(spark, data_dir), f"{output_root}/gateway_log")
    return ingest_files(spark, f"{output_root}/gateway_log", output_root).drop(
        "load_no"
    )


@job
def append_event_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: str = "2024-03-10",
) -> DataFrame:
    """Load the inbox in two batches, then replay the first batch to simulate a retried delivery.

    Reads `event_inbox` and appends to `events` and `quarantine`. Returns one row per payload, with the number
    of the load that inserted it. The second load preserves the first, and the replay is a no-op.
    """
    output_root = resolve_output_folder(spark, output_dir)
    payloads_df = read_table(spark, data_dir, "event_inbox")
    is_first_batch = F.col("received_at") < F.lit(second_load_from).cast("timestamp")
    for load_no, batch_filter in enumerate(
        [is_first_batch, ~is_first_batch, is_first_batch], 1
    ):
        outcomes_df = append_load(
            payloads_df.filter(batch_filter), output_root, load_no
        )
    return outcomes_df.drop(*events.JOB)


@job
def event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all event schema violations in the received payloads.

    Reads `event_inbox`. Returns one row per payload and violation, so a producer can fix all of them at once.
    Facets are validated separately by `facet_validation`.
    """
    validated_df = inbox.validate_payloads(_read_inbox(spark, data_dir))
    return validated_df.select("inbox_id", F.explode("violations").alias("violation"))


@job
def export_canonical_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_only: bool = False,
) -> DataFrame:
    """Export the stored events as canonical JSON Lines, and read each event's line back.

    Reads `run_events` and overwrites `export`, whose files contain only the JSON documents. Keys are sorted
    and nulls omitted, so equal events serialize identically. `export_index` stores the digest of each event's
    line, for mapping lines back to events and detecting corruption. If `index_only` is set, the index is
    returned without reading the export back, which avoids the job's only shuffle.
    """
    output_root = resolve_output_folder(spark, output_dir)
    events_df = spread(read_table(spark, data_dir, "run_events"), "event_id")
    serialized_df = stage(
        events_df.select("event_id", "run_id", events.event_json().alias("event_json"))
    )
    digest = F.unhex(F.sha2("event_json", 256)).alias("digest")
    _, index_df = run_concurrently(
        spark,
        [
            lambda: serialized_df.select("event_json")
            .write.mode("overwrite")
            .text(f"{output_root}/export"),
            lambda: replace_table(
                serialized_df.select("event_id", "run_id", digest),
                f"{output_root}/export_index",
            ),
        ],
    )
    if index_only:
        return index_df
    lines_df = with_computed_columns(
        spark.read.text(f"{output_root}/export").toDF("event_json"), digest=digest
    )
    distinct_lines_df = lines_df.dropDuplicates(["digest"])

    def join_exported_lines(entries_df: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return entries_df.join(distinct_lines_df, "digest")
        return skew_aware_lookup_join(
            entries_df,
            distinct_lines_df.join(entries_df.select("digest").distinct(), "digest"),
            ["digest"],
        )

    return transform_with_hot_key_split(index_df, ["digest"], join_exported_lines).drop(
        "digest"
    )


@job
def events_by_job_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "billing"
) -> DataFrame:
    """Return the events whose job name starts with `prefix`, numbered in arrival order.

    Reads `run_events`. The prefix is matched literally, and `seq` counts from 1 across all matching jobs, so
    the result replays the events the backend received from one team or workflow.
    """
    columns = ("job_name", "run_id", "event_type", "event_time")
    events_df = read_table(spark, data_dir, "run_events").select("event_id", *columns)
    return events.filter_by_job_prefix(events_df, prefix).select(
        "event_id", "seq", *columns
    )


@job
def event_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job's event times are unique and increase in arrival order.

    Reads `run_events`. Returns one row per job. Consumers cannot rely on arrival order for jobs that are
    not `in_order`.
    """
    return events.summarize_event_ordering(read_table(spark, data_dir, "run_events"))


@job
def latest_run_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted event table that keeps only the latest event per run and event type.

    Reads `run_events` and writes `compacted_events`. Returns one row per run and type, where `dropped` counts
    the retries and duplicates removed. Events without a type are treated as OTHER.
    """
    compacted_df = events.compact_events(read_table(spark, data_dir, "run_events"))
    stored_df = replace_table(
        compacted_df, f"{resolve_output_folder(spark, output_dir)}/compacted_events"
    )
    event_type = F.coalesce("event_type", F.lit("OTHER")).alias("event_type")
    return stored_df.select(
        "run_id", event_type, "event_id", "event_time", *events.JOB, "dropped"
    )


@job
def producer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by producer integration and version.

    Reads `run_events`. Returns one row per producer URI, to identify outdated versions that are still in use.
    """
    return events.producers(read_table(spark, data_dir, "run_events"))


@job
def source_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of datasets, jobs and runs per data source and day.

    Reads `run_events`. Mention counts are exact. Distinct counts use fixed-size sketches and are
    typically accurate to within one percent, regardless of event volume.
    """
    return events.summarize_source_activity(read_table(spark, data_dir, "run_events"))


@job
def flatten_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each received JSON document into leaf paths and values, for searching and comparison.

    Reads `event_inbox`, including payloads that are not valid events. Named array elements are keyed by name,
    as in `$.inputs[sales].namespace`, so paths do not depend on array order. A document that exceeds the depth
    or size limit produces one row with `value_type` 'beyond_limits'.
    """
    return matching.flatten(_read_inbox(spark, data_dir), "inbox_id", "payload")


@job
def golden_event_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare received events with the expected ones, and write a report of their differences.

    Reads `expected_events` and `event_inbox`, and writes `differences`. Each expected document is compared
    with the first payload of the same type and job. The outcome is match, mismatch, missing or invalid.
    """
    expected_df = read_table(spark, data_dir, "expected_events")
    comparison_df = stage(
        matching.match_by_job(expected_df, read_table(spark, data_dir, "event_inbox"))
    )
    replace_table(
        matching.build_difference_report(comparison_df),
        f"{resolve_output_folder(spark, output_dir)}/differences",
    )
    return comparison_df.select("expected_id", "inbox_id", "outcome")


@job
def golden_ordered_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each job sent the expected events, in the expected order.

    Reads `expected_events` and `event_inbox`. A job's n-th expected document is compared with its n-th
    payload; an event type mismatch is reported as out of order.
    """
    expected_df = read_table(spark, data_dir, "expected_events")
    return matching.match_in_order(
        expected_df, read_table(spark, data_dir, "event_inbox")
    ).drop("differences")


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "event_inbox"), "inbox_id")


def _read_output_tables(spark: SparkSession, output_dir: str) -> list[DataFrame]:
    """Read the event and quarantine tables, returning an empty DataFrame for any not yet written."""
    schema_names = {"events": "run_events", "quarantine": "event_inbox"}
    return [
        read_table_or_empty(
            spark, f"{output_dir}/{name}", f"{SCHEMAS[schema_name]}, load_no int"
        )
        for name, schema_name in schema_names.items()
    ]


def _read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    events_df, quarantine_df = _read_output_tables(spark, output_dir)
    accepted_df = events_df.select(
        *alias_columns(inbox_id="event_id", load_no="load_no", accepted=F.lit(True)),
        "event_type",
        "event_time",
        "run_id",
        *events.JOB,
        *alias_columns(
            input_count=size_or_zero("inputs"), output_count=size_or_zero("outputs")
        ),
    )
    rejected_df = quarantine_df.select(
        "inbox_id", "load_no", F.lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
