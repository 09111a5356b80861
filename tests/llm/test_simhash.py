"""Test SimHash clustering against a brute-force, all-pairs reference implementation."""

import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lineloom.llm import batches, queries, simhash
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    read_table_rows,
)


def compute_expected_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def compute_expected_clusters(rows: list[tuple], radius: int = 3) -> list[tuple]:
    fingerprints = {doc_id: compute_expected_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = simhash.covering_masks(radius)
    for bits in combinations(range(64), radius):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(mask & diff_bits == 0 for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, width):
    monkeypatch.setattr(batches, "STRETCH", 5)
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "Two\x0bWORDS",
        "ÄÖ a\x1cb c d",
        generate_text(1, 300) + " " * 40 + "end",
    ]:
        assert simhash.fingerprint(
            text.encode(), width
        ) % 2**64 == compute_expected_fingerprint(text, width)


def test_skewed_buckets_preserve_all_matches(spark, as_if_large):
    base_words = generate_text(2, 400).split()
    near_duplicates = [
        " ".join(base_words[shift:] + [f"tail{shift}"]) for shift in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *["same text again"] * 60,
        generate_text(3, 90_000),
    ]
    result_df = simhash.near_duplicate_groups(documents(spark, texts), tile_rows=4)
    clusters = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root, _ in collect_sorted_rows(result_df)
    ]
    assert_rows_equal(clusters, compute_expected_clusters(list(enumerate(texts))))


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    text, other_text, same_id_text, null_id_text = (
        generate_text(seed, 50) for seed in range(4, 8)
    )
    extra_rows = [
        (2, other_text),
        (None, text),
        (1, same_id_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = documents(spark, [text, text.upper(), other_text, None, ""], extra_rows)
    docs_df = docs_df.withColumns(
        {
            "a.map": F.create_map(F.lit(1), "text"),
            "repeated": F.lit(0),
            "first": F.lit(0),
        }
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [
            (0, text),
            (1, same_id_text),
            (2, other_text),
            (3, None),
            (None, null_id_text),
        ],
    )


def test_duplicate_or_null_ids_do_not_affect_matching(spark):
    text_a, text_b, unique_text = (generate_text(seed, 50) for seed in range(4, 7))
    docs_df = documents(
        spark,
        [],
        more=[
            (5, text_a),
            (5, text_b),
            (2, text_a),
            (9, text_b),
            (None, text_b),
            (None, unique_text),
        ],
    )
    result_df = simhash.near_duplicate_groups(docs_df)
    clusters = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root, _ in collect_sorted_rows(result_df)
    ]
    expected = [
        (5, text_a, 2),
        (5, text_b, 5),
        (2, text_a, 2),
        (9, text_b, 5),
        (None, text_b, 5),
        (None, unique_text, None),
    ]
    assert_rows_equal(
        clusters,
        [
            (doc_id, compute_expected_fingerprint(text), root)
            for doc_id, text, root in expected
        ],
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    tied_rows = [(1, "same text", source) for source in ("a", "b", None)]
    forward_result, reversed_result = (
        collect_sorted_rows(
            simhash.drop_near_duplicates(
                make_dataframe(spark, "doc_id long, text string, source string", rows)
            )
        )
        for rows in (tied_rows, tied_rows[::-1])
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = compute_expected_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.simhash_duplicates(spark, sample_dir),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )
