"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, quoted, make_struct
from lineloom.llm.batches import column_ddl, map_batches, text_bytes, iter_word_chunks
from lineloom.llm.components import connected_components, union_sets
from lineloom.llm.joins import (
    TILE_COLUMNS,
    broadcast_if_small,
    assign_tiles,
    merge_duplicate_keys,
    row_key,
)
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage_as_table

BITS = 64
SEED = 42
TILE_ROWS = 1024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint`, `component_id` and number of input `rows`.

    Fingerprints within Hamming distance `max_distance` are always connected, and each component is
    identified by its smallest id. Text is split on ASCII whitespace, with A-Z lowercased. A text of
    fewer than `shingle_words` words is a single shingle; a null or blank text has fingerprint 0, and
    tied bits resolve to 0. Rows with the same id and text count as one document; different texts are
    separate documents even if they share an id. Documents with a null id are matched as usual, and
    `component_id` is null if every id in the component is null.

    Texts are read once and never shuffled. Fingerprints are deduplicated before comparison, and large
    buckets are split into tiles of `tile_rows` that each emit a spanning forest instead of all pairs.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, tile_rows)
    return groups.select(
        "document.doc_id",
        "fingerprint",
        *alias_columns(component_id="first.doc_id"),
        "rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest id, nulls last.

    Ties are broken by a content hash, so the result does not depend on input order.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, TILE_ROWS)
    duplicates = broadcast_if_small(
        stage_as_table(
            groups.filter(F.col("document") != F.col("first")).select("document")
        )
    )
    unique_docs = merge_duplicate_keys(docs, "doc_id", _deduplicate_documents)
    return unique_docs.join(
        duplicates, row_key(unique_docs) == duplicates["document"], "anti"
    )


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius + 1) - 1 bit masks such that any `radius` bits are cleared by at least one mask.

    Each bit gets a non-zero code of radius + 1 bits, and mask v keeps the bits where `code & v` has
    odd parity. Any `radius` codes span a proper subspace, so some v is orthogonal to them all.
    """
    tables = np.arange(1, 2 ** (radius + 1))
    codes = np.resize(np.random.default_rng(SEED).permutation(tables), BITS)
    return [_pack_bits(np.bitwise_count(codes & table) % 2) for table in tables]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes."""
    bit_counts, shingle_count, words = np.zeros(BITS, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        bit_counts += _bit_counts(
            map(b" ".join, zip(*[words[offset:] for offset in range(shingle_words)]))
        )
        shingle_count += max(0, len(words) - shingle_words + 1)
    if words and not shingle_count:
        bit_counts = _bit_counts([b" ".join(words)])
        shingle_count = 1
    return _pack_bits(2 * bit_counts > shingle_count)


def _bit_counts(shingles) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    return (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )


def _pack_bits(bits: np.ndarray) -> int:
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> dict:
    fingerprints = [
        fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
    ]
    return {
        "document": batch["document"],
        "fingerprint": pa.array(fingerprints, pa.int64()),
    }


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each `document` with its `fingerprint`, number of `rows` and the `first` document of its component."""
    if shingle_words < 1 or not 0 <= max_distance <= 10:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 10"
        )
    texts = docs.select(row_key(docs).alias("document"), text_bytes())
    schema = f"{column_ddl(texts, 'document')}, fingerprint long"
    hashed = map_batches(texts, partial(_compute_fingerprints, shingle_words), schema)
    documents = stage_as_table(
        hashed.groupBy("document", "fingerprint").agg(F.count("*").alias("rows"))
    )
    edges = _find_links(
        documents.select("fingerprint").distinct(), max_distance, tile_rows
    )
    roots = broadcast_if_small(connected_components(edges).toDF("fingerprint", "root"))
    with_roots = skew_aware_lookup_join(
        documents, roots, ["fingerprint"], "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    first_document = F.min(
        make_struct(has_no_id=F.isnull("document.doc_id"), document="document")
    )["document"]
    return skew_aware_lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(first_document.alias("first")),
        ["root"],
    )


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        row_key(docs).alias("document"),
        F.struct(*map(quoted, docs.columns)).alias("row"),
    )
    return (
        rows.groupBy("document")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def _find_links(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return (`node`, `parent`) edges that connect all fingerprints within Hamming distance `max_distance`."""
    masked = F.array(
        *[
            F.col("fingerprint").bitwiseAND(mask)
            for mask in covering_masks(max_distance)
        ]
    )
    bucket_key = ["table", "masked"]
    members = distinct_fingerprints.select(
        "*", F.posexplode(masked).alias(*bucket_key), F.lit(True).alias("at_home")
    )
    tiles = (
        assign_tiles(members, bucket_key, "fingerprint", tile_rows)
        .groupBy(*bucket_key, *TILE_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("fingerprint", "is_host", "is_probe"))
            ).alias("members")
        )
    )
    return map_batches(
        tiles.select("members"),
        partial(_spanning_links, max_distance),
        "node long, parent long",
    )


def _spanning_links(max_distance: int, tiles: pa.RecordBatch) -> dict:
    """Link each fingerprint to the smallest one in its connected component within the tile."""
    fields = tiles["members"].flatten().flatten()
    fingerprints, is_host, is_probe = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    offsets = tiles["members"].offsets.to_numpy()
    parents = fingerprints.copy()
    for start, end in pairwise(offsets - offsets[0]):
        hosts = np.flatnonzero(is_host[start:end])
        probes = np.flatnonzero(is_probe[start:end])
        left, right = np.nonzero(
            np.bitwise_count(
                fingerprints[start + hosts, None] ^ fingerprints[start + probes]
            )
            <= max_distance
        )
        parents[start:end] = fingerprints[
            start + union_sets(np.arange(end - start), hosts[left], probes[right])
        ]
    has_parent = fingerprints != parents
    return {"node": fingerprints[has_parent], "parent": parents[has_parent]}
