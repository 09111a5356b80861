"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). All but the last return documents with the input schema,
including any extra columns. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm import decontamination, language, queries, secret_scan, simhash
from lineloom.session import job, stage_as_table
from lineloom.sources.tables import read_table


@job
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with a low confidence score.

    Texts that are null, empty or contain no letters are dropped. Documents without `lang` or id are scored as
    usual, and duplicate rows get the same result. If no document has a `lang`, all texts with a letter are kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


@job
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by clustering SimHash fingerprints (3-word shingles, Hamming distance at most 3).

    Each cluster keeps the row with the smallest id, nulls last, and duplicate rows collapse to one. Null and
    empty texts form one cluster. Each row is compared on its own text, even if its id is null or not unique.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@job
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Matching uses only the text, not the id. Null and empty texts are kept, and null and empty items never match.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@job
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute `n_chars`.

    All rows are kept, including duplicates and rows without an id. A null text stays null, as does its `n_chars`.
    """
    redacted = secret_scan.redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


@job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens, one row per document chunk.

    Every row is packed; a null or empty text yields only the end token. Ties in length are broken by id.
    """
    return queries.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_as_table(stage_fn(spark, docs, sf_dir))
    return docs
