"""Incrementally ingest an orchestrator's log using a persisted cursor."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.session import job, resolve_output_folder, run_concurrently, stage
from lineloom.sinks.files import get_batch_folder, read_table_or_empty, replace_table
from lineloom.sinks.keyed_table import KeyedTable
from lineloom.sources import scheduler
from lineloom.sources.tables import SCHEMAS, stream_table
from lineloom.streaming.runner import run_stream

DEFAULT_PAGE_RECORDS = 100_000_000


class BadRecordError(RuntimeError):
    """Raised when ingestion stops before a record that cannot be converted to an event."""


class LogTail:
    """Converts new log records to events, paginating by ascending storage id.

    The only state carried between pages is the cursor and the records of unfinished runs and steps.
    That state is a table rather than one object per run, so a run may have any number of steps.
    The cursor is committed last, so a partially written page is overwritten on retry.

    Late records (ids at or below the cursor) are deduplicated against those already ingested. If they
    are new, their runs are replayed from `tailed_records` and the affected pages are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        page_records: int = DEFAULT_PAGE_RECORDS,
        stop_at_bad: bool = False,
    ) -> None:
        log_schema = StructType.fromDDL(SCHEMAS["scheduler_log"])
        record_schema = StructType(
            [log_schema[column] for column in scheduler.RECORD_COLUMNS]
        )
        self.folder = folder
        self.page_records = page_records
        self.stop_at_bad = stop_at_bad
        self.unfinished = KeyedTable(
            spark, f"{folder}/unfinished_records", record_schema, ["storage_id"]
        )
        self.cursor = KeyedTable(
            spark,
            f"{folder}/cursor",
            StructType([log_schema["storage_id"]]),
            ["storage_id"],
        )

    def position(self) -> int | None:
        """Return the last processed storage id, or None before the first commit."""
        return (
            None
            if self.cursor.last_commit() is None
            else self.cursor.read().first().storage_id
        )

    def advance(self, batch_df: DataFrame) -> None:
        """Process a batch of log records, skipping those already ingested."""
        storage_id = F.col("storage_id")
        position = self.position()
        pending = stage(batch_df.dropDuplicates(["storage_id"]))
        if position is not None:
            self._catch_up(pending.filter(storage_id <= position), position)
            pending = pending.filter(storage_id > position)
        first_bad_id = (
            scheduler.bad_records(pending).agg(F.min(storage_id)).first()[0]
            if self.stop_at_bad
            else None
        )
        if first_bad_id is not None:
            pending = pending.filter(storage_id < first_bad_id)
        for page_end in self._page_ends(pending):
            self._write_page(pending.filter(storage_id <= page_end), page_end)
            pending = pending.filter(storage_id > page_end)
        if first_bad_id is not None:
            raise BadRecordError(f"stopped before the bad record {first_bad_id}")

    def _page_ends(self, pending: DataFrame) -> list[int]:
        num_records, max_id = pending.agg(F.count("*"), F.max("storage_id")).first()
        num_pages = math.ceil(num_records / self.page_records)
        if num_pages <= 1:
            return [max_id] * num_pages
        bounds = F.percentile_approx(
            "storage_id",
            [page / num_pages for page in range(1, num_pages)],
            100 * num_pages,
        )
        return sorted({*pending.agg(bounds).first()[0], max_id})

    def _next_page(self) -> int:
        last_page = self.cursor.last_commit()
        return 0 if last_page is None else last_page + 1

    def _write_page(self, log: DataFrame, page_end: int) -> None:
        page = self._next_page()
        position = self.position()
        records = scheduler.get_valid_records(log).unionByName(
            self.unfinished.read(before=page)
        )
        attempts = stage(scheduler.with_attempts(records))
        new_df = (
            attempts
            if position is None
            else attempts.filter(F.col("storage_id") > position)
        )
        write_events = partial(
            replace_table,
            scheduler.as_events(new_df),
            get_batch_folder(self._path("events"), page),
        )
        self._commit(
            page, log, write_events, scheduler.unfinished_records(attempts), page_end
        )

    def _catch_up(self, candidates: DataFrame, position: int) -> None:
        if candidates.isEmpty():
            return
        page = self._next_page()
        schema = f"{self.unfinished.schema.toDDL()}, batch int"
        ingested_df, rejected_df = (
            read_table_or_empty(
                candidates.sparkSession, self._path(name), schema
            ).filter(F.col("batch") < page)
            for name in ("records", "bad_records")
        )
        late_df = stage(
            candidates.join(ingested_df.unionByName(rejected_df), "storage_id", "anti")
        )
        valid_df = scheduler.get_valid_records(late_df).withColumn("batch", F.lit(page))
        bad_df = scheduler.bad_records(late_df)
        if self.stop_at_bad and not bad_df.isEmpty():
            raise BadRecordError(
                f"stopped before the bad record {bad_df.agg(F.min('storage_id')).first()[0]}"
            )
        if valid_df.isEmpty() and bad_df.isEmpty():
            return

        def get_matching_records(join_key: str, keys_df: DataFrame) -> DataFrame:
            return ingested_df.unionByName(valid_df).join(
                keys_df.select(join_key).distinct(), join_key, "semi"
            )

        replay_df = stage(
            get_matching_records("batch", get_matching_records("run_id", valid_df))
        )
        attempts = stage(
            scheduler.with_attempts(
                stage(get_matching_records("run_id", replay_df).drop("batch"))
            )
        )
        events = scheduler.as_events(attempts).join(
            replay_df.select("storage_id", "batch"), "storage_id"
        )
        writer = (
            events.hint("rebalance", "batch")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        unaffected_df = self.unfinished.read(before=page).join(
            replay_df.select("run_id").distinct(), "run_id", "anti"
        )
        unfinished = unaffected_df.unionByName(scheduler.unfinished_records(attempts))
        write_events = partial(
            writer.parquet, self._path("events"), partitionBy="batch"
        )
        self._commit(page, late_df, write_events, unfinished, position)

    def _commit(
        self,
        page: int,
        log: DataFrame,
        write_events: Callable,
        unfinished: DataFrame,
        position: int,
    ) -> None:
        spark = log.sparkSession
        outputs = {
            "records": scheduler.get_valid_records(log),
            "bad_records": scheduler.bad_records(log),
        }
        writes = [
            partial(replace_table, df, get_batch_folder(self._path(name), page))
            for name, df in outputs.items()
        ]
        run_concurrently(
            spark,
            [*writes, write_events, partial(self.unfinished.replace, unfinished, page)],
        )
        cursor_col = F.lit(position).cast("bigint").alias("storage_id")
        self.cursor.replace(spark.range(1, numPartitions=1).select(cursor_col), page)

    def _path(self, name: str) -> str:
        return f"{self.folder}/tailed_{name}"


@job
def stream_scheduler_tail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_records: int = DEFAULT_PAGE_RECORDS,
    every: str | None = None,
    stop_at_bad: bool = False,
) -> DataFrame:
    """Stream the orchestrator's log into run events and return the unfinished runs and steps.

    Reads `scheduler_log` and writes to `tailed_events`, `tailed_records` and `tailed_bad_records`. Files may
    arrive out of storage id order: each micro-batch pages through all new files, and a late record
    behind the cursor triggers a replay of its run.
    """
    folder = resolve_output_folder(spark, output_dir)
    log = stream_table(spark, data_dir, "scheduler_log", max_files=None)
    tail = LogTail(spark, folder, page_records, stop_at_bad)
    run_stream(
        log,
        lambda batch_df, _: tail.advance(batch_df),
        f"{folder}/checkpoints/scheduler_tail",
        every,
    )
    return scheduler.summarize_open_runs(tail.unfinished.read())
