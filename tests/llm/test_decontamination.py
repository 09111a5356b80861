"""Tests for benchmark decontamination against a brute-force comparison of every window with every item."""

import math
from collections import Counter

import pytest
import regex

from lineloom.llm import queries
from lineloom.llm.decontamination import find_benchmark_matches, drop_contaminated
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

PREAMBLE = "answer the following question with one word only"
BENCHMARK_ITEMS = [
    generate_text(1, 60),
    generate_text(2, 60),
    f"{PREAMBLE} {generate_text(3, 14)}",
    f"{PREAMBLE} {generate_text(4, 14)}",
    "la di da " * 8,
    "Yes.",
]


def benchmark(spark, texts=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id long, text string", list(enumerate(texts)))
    )


def shingles(text: str | None) -> list[tuple]:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def compute_expected_matches(
    texts: list, items: list, min_similarity: float
) -> list[tuple]:
    bags = [Counter(shingles(item)) for item in items]
    item_freq = Counter(shingle for bag in bags for shingle in bag)

    def weighted_jaccard(bag: Counter, window: Counter) -> float:
        def sum_weights(counts: Counter) -> int:
            return sum(
                n * (math.ceil(1000 / item_freq[s] ** 0.5) if s in bag else 1000)
                for s, n in counts.items()
            )

        return sum_weights(bag & window) / sum_weights(bag | window)

    matches = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, bag in enumerate(bags):
            windows = [
                Counter(doc_shingles[i : i + bag.total()])
                for i in range(max(len(doc_shingles) - bag.total(), 0) + 1)
            ]
            matches.append(
                (
                    doc_id,
                    item_id,
                    max(weighted_jaccard(bag, window) for window in windows),
                )
            )
    return [match for match in matches if match[2] >= min_similarity]


def make_perturbed_copies() -> list[str]:
    words, texts = BENCHMARK_ITEMS[0].split(), []
    for offset in range(0, 30, 2):
        substituted = [*words[:offset], "other", *words[offset + 1 :]]
        for variant in (words[offset:], words[: 60 - offset], substituted):
            texts += [
                " ".join(variant),
                f"{generate_text(offset, 20)} {' '.join(variant)} {generate_text(offset + 99, 9)}",
            ]
    return texts


@pytest.mark.parametrize("large", [False, True])
def test_matches_agree_with_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    reformatted_item = BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n")
    texts = [
        *EDGE_CASE_TEXTS,
        *make_perturbed_copies(),
        reformatted_item,
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[3]}",
        PREAMBLE,
        "la di da " * 40,
        "yes",
        "yes sir",
    ]
    matches_df = find_benchmark_matches(documents(spark, texts), benchmark(spark))
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "similarity"),
        compute_expected_matches(texts, BENCHMARK_ITEMS, 0.8),
    )


def test_index_finds_all_windows_within_max_distance(spark):
    texts = make_perturbed_copies()[::2]
    all_matches, near_matches = (
        collect_sorted_rows(
            find_benchmark_matches(
                documents(spark, texts),
                benchmark(spark),
                min_similarity=0.4,
                max_distance=radius,
            )
        )
        for radius in (64, 11)
    )
    assert_rows_equal(
        [match[:3] for match in all_matches],
        compute_expected_matches(texts, BENCHMARK_ITEMS, 0.4),
    )
    assert (
        {match for match in all_matches if match[3] <= 11}
        <= set(near_matches)
        != set(all_matches)
    )
    assert max(match[3] for match in near_matches) <= 11


def test_drops_only_contaminated_rows(spark):
    contaminated_text = (
        f"{generate_text(7, 60_000)} {BENCHMARK_ITEMS[0]} and {BENCHMARK_ITEMS[0]}"
    )
    docs_df = documents(
        spark,
        EDGE_CASE_TEXTS,
        more=[
            (1, contaminated_text),
            (1, contaminated_text),
            (None, BENCHMARK_ITEMS[1]),
            (None, "clean"),
        ],
    )
    items_df = benchmark(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], None, "?!"])
    matches = collect_sorted_rows(
        find_benchmark_matches(docs_df, items_df), "doc_id", "item_id", "first_word"
    )
    assert_rows_equal(matches, [(1, 0, 60_000), (1, 6, 60_000), (None, 1, 0)])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [*enumerate(EDGE_CASE_TEXTS), (None, "clean")],
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0


def test_query_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [
        set(shingles(text))
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = {
        doc_id: set(shingles(text))
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item <= doc_shingles for item in items))
        for doc_id, doc_shingles in docs.items()
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert_rows_equal(leaks_df.select("doc_id", "contaminated"), expected)
    assert any(flag for _, flag in expected) and "Python" not in get_executed_plan(
        leaks_df
    )
