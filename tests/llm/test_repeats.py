"""Tests for the run-length index and repeated substring removal against brute-force window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.llm import queries
from lineloom.llm.fragments import cut
from lineloom.llm.repeats import remove_repeated_substrings
from lineloom.llm.run_length_index import RunLengthIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab", b"a" * 9]), max_size=12
).map(b"".join)
property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def compute_expected_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + window_size]
        for _, text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, repeated in zip(text, mask) if not repeated),
            )
        )
    return results


@property_test_settings
@given(
    st.lists(
        st.tuples(repetitive_bytes, st.sampled_from([1, 1, 1, 3])),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(
    string_counts,
):
    strings, counts = zip(*string_counts)
    index = RunLengthIndex(list(strings), np.array(counts))
    suffixes = [
        (string[start:], count)
        for string, count in string_counts
        for start in range(len(string) + 1)
    ]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for j, (other, _) in enumerate(suffixes)
                if j != i or count > 1
            ),
            default=0,
        )
        for i, (suffix, count) in enumerate(suffixes)
    ]
    assert index.matching_statistics().tolist() == expected


def test_duplicates_add_no_runs_to_index():
    text = generate_text(1, 80).encode()
    single_index = RunLengthIndex([text], np.array([1]))
    duplicated_index = RunLengthIndex([text] * 20, np.full(20, 1000))
    assert len(duplicated_index.first_row) == len(single_index.first_row) < len(text)


@property_test_settings
@given(st.lists(repetitive_bytes, max_size=4), st.integers(8, 16))
def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor(
    texts, anchor_size
):
    positions, anchors = [], {}
    for batch in cut(texts, 16, anchor_size):
        for text_index, start, size, anchor, _ in zip(*batch):
            for offset in range(start, start + size - 15):
                positions.append((text_index, offset))
                assert (
                    anchors.setdefault(texts[text_index][offset : offset + 16], anchor)
                    == anchor
                )
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 15)
    ]


def test_repeated_substring_boundary_cases(spark):
    passage = generate_text(2, 200)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>{passage[600:700]}",
        f"{passage[700:800]}[{passage[300:500]}]",
        passage[600:800],
        "é" * 100,
        "ü" * 101,
        "ab " * 900,
        f"{long_text} {long_text[262_000:262_400]}",
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(4, 60)),
        (50, generate_text(4, 60)),
        (None, generate_text(9, 60)),
    ]
    result_df = remove_repeated_substrings(documents(spark, texts, more=rows[-3:]))
    assert_rows_equal(result_df, compute_expected_repeats(rows, 200))


def test_skewed_anchors_are_split_without_missing_repeats(spark, as_if_large):
    line = generate_text(5, 20)[:62]
    passage = generate_text(6, 30)
    texts = [
        f"{generate_text(100 + n, 15)} {(line, passage, line[: 50 + n % 13])[n % 3]} {generate_text(300 + n, 15)}"
        for n in range(90)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, texts), min_bytes=64, anchor_fragments=2
    )
    assert_rows_equal(result_df, compute_expected_repeats(list(enumerate(texts)), 64))


@pytest.mark.parametrize("large", [False, True])
def test_removes_repeats_per_row_with_null_or_duplicate_ids(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    text = generate_text(7, 100)
    other_text = generate_text(8, 200)
    quoted_text = generate_text(10, 80)
    extra_rows = [
        (0, other_text),
        (0, ""),
        (None, f"<{quoted_text}>"),
        (None, generate_text(11, 80)),
        (None, None),
        *[(7, generate_text(12, 60))] * 40,
    ]
    result_df = remove_repeated_substrings(
        documents(spark, [text, text, quoted_text], more=extra_rows)
    )
    assert_rows_equal(
        result_df,
        compute_expected_repeats(
            [*enumerate([text, text, quoted_text]), *extra_rows], 200
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, rough_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in compute_expected_repeats(
            read_table_rows(rough_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, rough_dir), expected)
