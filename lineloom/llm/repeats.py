"""Remove long repeated byte strings from a corpus using run-length compressed BWT indexes.

An index of the whole corpus would not fit on one machine, so the corpus is sharded by content:

1. Texts are split into fragments such that identical windows share an anchor (`fragments`). A fragment
   whose anchor occurs nowhere else cannot contain a repeat, so its text is never fetched.
2. The remaining fragments are counted by anchor and digest, 64 bits each, and one copy of each is fetched.
3. Fragments with the same anchor go to the same shard. Each shard is indexed with its copy counts,
   and its matching statistics identify the long matches (`run_length_index`).
4. If an anchor is skewed, with too many distinct fragments for one shard, its fragments are split again
   with longer anchors. The last anchor covers the whole window, so no skewed anchors remain.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lineloom.functions.columns import alias_columns
from lineloom.llm.batches import column_ddl, map_batches, text_bytes
from lineloom.llm.fragments import Fragments, cut
from lineloom.llm.joins import (
    broadcast_if_small,
    ids_are_unique,
    merge_duplicate_keys,
    row_key,
)
from lineloom.llm.run_length_index import RunLengthIndex
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage_as_table

SHARD_BYTES = 1 << 17

_FRAGMENT_KEY = ["anchor", "digest"]
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*_FRAGMENT_KEY, "start", "end", "copies"], pa.int64())
    | {"text": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, anchor_fragments: int = 1024
) -> DataFrame:
    """Return each document's `n_bytes`, maximal removed `spans` (byte offsets, end exclusive) and `kept` bytes.

    A byte is removed if it is covered by a substring of `min_bytes` that also occurs elsewhere in the
    corpus, so no occurrence is kept. Matches may overlap or occur within one document, but never cross
    documents. `kept` is binary, since a span may split a multi-byte character. Null text is treated as empty.
    Every row is a separate text, even if its id is null or duplicated, so duplicate rows count as repeats.

    An anchor with more than `anchor_fragments` distinct fragments is split; this does not affect the results.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    # The key is copied to every fragment, so use the id alone when it is unique.
    has_unique_ids = ids_are_unique(docs)
    key, doc_id_column = (
        ("doc_id", "id") if has_unique_ids else (row_key(docs), "id.doc_id")
    )
    keyed_docs = docs.select(
        *alias_columns(id=key, copies=F.lit(1).cast("long")), text_bytes()
    )
    texts = (
        keyed_docs
        if has_unique_ids
        else merge_duplicate_keys(keyed_docs, "id", _collapse_duplicate_rows)
    )
    anchor_sizes = sorted(
        {max(8, min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
    )
    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes, anchor_fragments)
    spans_by_text = spans.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("marks")
    )
    schema = f"{column_ddl(docs, 'doc_id')}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    docs_with_spans = skew_aware_lookup_join(
        _compress_texts(keyed_docs), spans_by_text, ["id"], "left"
    )
    return map_batches(
        docs_with_spans.withColumn("id", F.col(doc_id_column)), _remove_spans, schema
    )


def _collapse_duplicate_rows(repeated: DataFrame) -> DataFrame:
    """Deduplicate rows and count the copies, so duplicates do not all supply the same fragments and skew a shard."""
    return stage_as_table(
        repeated.groupBy("id").agg(
            *alias_columns(copies=F.count("*"), text=F.first("text"))
        )
    )


def _find_repeated_spans(
    texts: DataFrame,
    window_size: int,
    anchor_sizes: Sequence[int],
    anchor_fragments: int,
) -> DataFrame:
    """Return possibly overlapping (`id`, `start`, `end`) spans of repeated windows in (`id`, `copies`, `text`) rows."""
    anchor_size, *remaining_sizes = anchor_sizes
    schema = f"{column_ddl(texts, 'id')}, copies long, start int, size int, anchor long, digest long"
    fragments = texts.mapInArrow(
        lambda batches: _emit_fragment_metadata(batches, window_size, anchor_size),
        schema,
    )
    anchor_counts = texts.mapInArrow(
        lambda batches: _emit_anchor_counts(batches, window_size, anchor_size),
        "anchor long, uses long",
    )
    repeated_anchors = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor")
    )
    candidates = stage_as_table(
        skew_aware_lookup_join(fragments, repeated_anchors, ["anchor"])
    )

    aggregates = alias_columns(
        first=F.min(F.struct("id", "start", "size")), copies=F.sum("copies")
    )
    distinct_fragments = stage_as_table(
        candidates.groupBy(*_FRAGMENT_KEY).agg(*aggregates)
    )
    is_skewed = (F.col("count") > anchor_fragments) & F.lit(bool(remaining_sizes))
    skewed_anchors = stage_as_table(
        distinct_fragments.groupBy("anchor").count().where(is_skewed)
    )
    flagged_fragments = distinct_fragments.join(
        broadcast_if_small(skewed_anchors), "anchor", "left"
    ).withColumn("crowded", F.isnotnull("count"))
    results = stage_as_table(
        _find_long_matches(_with_text(flagged_fragments, texts), window_size)
    )

    matches = results.where(F.isnull("text")).select(*_FRAGMENT_KEY, "start", "end")
    if not skewed_anchors.isEmpty():
        skewed_fragments = results.where(F.isnotnull("text")).select(
            F.struct(*_FRAGMENT_KEY).alias("id"), "copies", "text"
        )
        skewed_matches = _find_repeated_spans(
            skewed_fragments, window_size, remaining_sizes, anchor_fragments
        )
        matches = matches.unionByName(skewed_matches.select("id.*", "start", "end"))
    occurrences = candidates.select(
        *_FRAGMENT_KEY, "id", F.col("start").alias("offset")
    )
    return occurrences.join(matches, _FRAGMENT_KEY).select(
        "id",
        *alias_columns(
            start=F.col("offset") + F.col("start"), end=F.col("offset") + F.col("end")
        ),
    )


def _fragment_batches(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_size: int
) -> Iterator[tuple]:
    """Yield (batch, texts, `Fragments`) for each batch that has fragments."""
    for batch in batches:
        texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
        if chunks := list(cut(texts, window_size, anchor_size)):
            yield batch, texts, Fragments(*map(np.concatenate, zip(*chunks)))


def _emit_anchor_counts(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch, _, fragments in _fragment_batches(batches, window_size, anchor_size):
        copies = batch["copies"].to_numpy()[fragments.text]
        yield pa.record_batch(
            {"anchor": fragments.anchor, "uses": fragments.anchor_count * copies}
        )


def _emit_fragment_metadata(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts, fragments in _fragment_batches(batches, window_size, anchor_size):
        digests = _digests(
            _slices(texts, fragments.text, fragments.start, fragments.size)
        )
        parent_columns = {
            name: batch[name].take(fragments.text) for name in ("id", "copies")
        }
        fragment_columns = {
            "start": fragments.start,
            "size": fragments.size,
            "anchor": fragments.anchor,
            "digest": digests,
        }
        yield pa.record_batch(parent_columns | fragment_columns)


def _slices(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    locations = zip(text_indices.tolist(), starts.tolist(), (starts + sizes).tolist())
    return (texts[text_index][start:end] for text_index, start, end in locations)


def _digests(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with zstd before a join, as the shuffle codec lacks the entropy coding that compresses prose."""

    def compress(batch: pa.RecordBatch) -> dict:
        compressed = map(
            zstandard.ZstdCompressor(level=1).compress, batch["text"].to_pylist()
        )
        return {"id": batch["id"], "text": pa.array(compressed, pa.binary())}

    return map_batches(
        texts.select("id", "text"), compress, f"{column_ddl(texts, 'id')}, text binary"
    )


def _decompress_texts(batch: pa.RecordBatch) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist()))


def _with_text(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each distinct fragment's `text`, extracted from its `first` occurrence."""
    request = F.struct(*_FRAGMENT_KEY, "copies", "crowded", "first.start", "first.size")
    requests = fragments.groupBy("first.id").agg(
        F.collect_list(request).alias("requests")
    )

    def extract_fragments(batch: pa.RecordBatch) -> dict:
        request_batch = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        locations = map(
            np.asarray,
            (
                batch["requests"].value_parent_indices(),
                request_batch["start"],
                request_batch["size"],
            ),
        )
        fragment_texts = list(_slices(_decompress_texts(batch), *locations))
        # A different text with the same id joins to the same requests, so filter it out by digest.
        digest_matches = _digests(fragment_texts) == request_batch["digest"].to_numpy()
        extracted = request_batch.drop_columns(["start", "size"]).append_column(
            "text", pa.array(fragment_texts, pa.binary())
        )
        return dict(
            zip(extracted.column_names, extracted.filter(digest_matches).columns)
        )

    schema = "anchor long, digest long, copies long, crowded boolean, text binary"
    return map_batches(
        _compress_texts(texts).join(requests, "id"), extract_fragments, schema
    )


def _find_long_matches(fragments: DataFrame, window_size: int) -> DataFrame:
    """Find the `start` and `end` of matches in each fragment. Those of skewed anchors pass through with their `text`."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, buffered_bytes = [], 0
        for batch in batches:
            yield _outcome(
                **batch.filter(batch["crowded"]).drop_columns("crowded").to_pydict()
            )
            non_skewed = batch.filter(pc.invert(batch["crowded"])).select(
                [*_FRAGMENT_KEY, "copies", "text"]
            )
            for fragment in zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in non_skewed.columns
                )
            ):
                if buffered_bytes >= SHARD_BYTES and fragment[0] != shard[-1][0]:
                    yield _find_shard_matches(shard, window_size)
                    shard, buffered_bytes = [], 0
                shard.append(fragment)
                buffered_bytes += len(fragment[-1])
        if shard:
            yield _find_shard_matches(shard, window_size)

    partitioned = fragments.repartition(
        F.when(F.col("crowded"), F.col("digest")).otherwise(F.col("anchor"))
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        match_partition, from_arrow_schema(_MATCH_SCHEMA)
    )


def _find_shard_matches(shard: list[tuple], window_size: int) -> pa.RecordBatch:
    anchors, digests, copies, strings = zip(*shard)
    index = RunLengthIndex(list(strings), np.array(copies))
    match_starts = np.flatnonzero(index.matching_statistics() >= window_size)
    starts, ends = _merge_spans(match_starts, match_starts + window_size)
    string_indices = np.searchsorted(index.offsets, starts, "right") - 1
    anchor, digest, offset = (
        np.take(column, string_indices) for column in (anchors, digests, index.offsets)
    )
    return _outcome(
        anchor=anchor, digest=digest, start=starts - offset, end=ends - offset
    )


def _outcome(**columns) -> pa.RecordBatch:
    num_rows = len(columns["anchor"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _MATCH_SCHEMA
        ],
        _MATCH_SCHEMA,
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = _decompress_texts(batch)
    merged_spans = []
    cleaned_texts = []
    for text, spans in zip(texts, batch["marks"]):
        starts, ends = (
            _merge_spans(*map(np.asarray, spans.values.flatten()))
            if spans.is_valid
            else ((), ())
        )
        merged_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
            )
        )
    return {
        "doc_id": batch["id"],
        "n_bytes": pa.array(map(len, texts), pa.int64()),
        "spans": pa.array(merged_spans, _SPANS_TYPE),
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
