"""Jobs that run each corpus operator on its full table with production parameters and summarise the results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct, translate
from lineloom.llm import (
    chat,
    decontamination,
    language,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
)
from lineloom.llm.embedding_dedup import embedding_groups
from lineloom.llm.joins import broadcast_if_small, ids_are_unique, row_key
from lineloom.llm.sampling import is_held_out
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import job
from lineloom.sinks.files import get_folder_size_bytes
from lineloom.sources.tables import read_table, get_table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUALITY_THRESHOLD = 0.7

# A Parquet file up to this size often has a single row group, which is read by one task regardless of input splits.
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    is_single_small_file = (
        len(docs.inputFiles()) == 1
        and get_folder_size_bytes(spark, get_table_path(data_dir, "documents"))
        <= _ROW_GROUP_BYTES
    )
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_single_small_file
        else docs
    )


@job
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, its group, and whether to keep it."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


@job
def document_shards(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """Assign a slot and shard to every document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), shards)


@job
def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of 200 bytes or more, with a digest of the remaining bytes."""
    return repeats.remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=F.col("n_bytes") - F.length("kept"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


@job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is `contaminated`, how many benchmark items it matches, and its best match."""
    matches = decontamination.find_benchmark_matches(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_item_id = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    aggregates = alias_columns(
        n=F.count("*"), item_id=best_item_id, similarity=F.max("similarity")
    )
    return _aggregate_per_document(spark, data_dir, matches, *aggregates).select(
        "doc_id",
        *alias_columns(
            contaminated=F.isnotnull("n"), n_items=F.zeroifnull("n"), item_id="item_id"
        ),
        F.zeroifnull("similarity").alias("similarity"),
    )


@job
def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    return pack(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token `ids`.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER
    chunks = packing.pack_documents(docs, str(tokenizer_path), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


@job
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of its base rule matches, and all its `spans`.

    Spans are formatted as kind:start:end and cover the full match, so an assignment's span starts at its name.
    """
    kind_rank = translate(
        "kind", {kind: rank for rank, kind in enumerate(secret_scan.KINDS)}
    )
    span = make_struct(
        start="match_start",
        rank=kind_rank,
        written=F.concat_ws(":", "kind", "match_start", "end"),
    )

    def concat_sorted_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["written"], ",")

    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in secret_scan.KINDS
    ]
    span_lists = alias_columns(
        base=concat_sorted_spans(F.when(F.col("kind") != secret_scan.RANDOM, span)),
        spans=concat_sorted_spans(span),
    )
    summary = _aggregate_per_document(spark, data_dir, findings, *counts, *span_lists)
    *base_counts, random_count = [
        F.zeroifnull(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS
    ]
    span_columns = alias_columns(
        base_sha256=F.sha2(F.coalesce("base", F.lit("")), 256),
        spans=F.coalesce("spans", F.lit("")),
    )
    return summary.select("doc_id", *base_counts, *span_columns, random_count)


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% holdout set."""
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = language.with_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


@job
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on documents labelled good as positives and excluding the holdout set."""
    unlabelled = read_table(spark, data_dir, "documents").filter(~is_held_out())
    positive_ids = (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )
    model = quality.train_quality_model(
        unlabelled.join(broadcast_if_small(positive_ids), "doc_id", "semi"), unlabelled
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = quality.with_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        *alias_columns(held_out=is_held_out(), score="score", predicted=predicted),
    )


@job
def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, and report turns that violate the role order."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.TEMPLATE
) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and of the text included in the loss.

    Parts are parsed in parallel. A SHA-256 cannot be combined from partial digests, so the final
    step has to collect each full conversation; no earlier step does.
    """
    turn_lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_segments = F.transform(
        F.filter("segments", lambda seg: seg.loss),
        lambda seg: template.unescape(seg.text),
    )
    parsed_part = make_struct(
        part="part",
        turns=F.array_join(turn_lines, ""),
        loss=F.array_join(loss_segments, ""),
    )
    conversations = (
        chat.format_conversations(turns, template)
        .withColumn("turns", template.parse(F.col("text")))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.min(F.get("violations", 0))["violation"].alias("first_violation"),
        )
    )
    loss_text = F.array_join("parts.loss", "")
    digests = alias_columns(
        turns_sha256=F.sha2(F.array_join("parts.turns", ""), 256),
        loss_chars=F.length(loss_text).cast("long"),
        loss_sha256=F.sha2(loss_text, 256),
    )
    is_valid = F.isnull("first_violation").alias("valid")
    return conversations.select(
        "conv_id", "n_turns", *digests, "formatted_chars", is_valid, "first_violation"
    )


def _aggregate_per_document(
    spark: SparkSession, data_dir: str, findings: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per row of `documents`, with aggregates of the findings in its text, or nulls if it has none.

    The text column is scanned again only if any id is null or duplicated.
    """
    docs = read_table(spark, data_dir, "documents")
    join_key = (
        F.struct("doc_id") if ids_are_unique(docs) else F.struct("doc_id", "text_hash")
    ).alias("document")
    doc_keys = (
        docs.select(row_key(docs).alias("key"))
        .select("key.*")
        .select("doc_id", join_key)
    )
    return skew_aware_lookup_join(
        doc_keys, findings.groupBy(join_key).agg(*aggregates), ["document"], "left"
    )
