"""Tests for report queries with null IDs, duplicate IDs and duplicate rows. The password is a fake test value."""

import hashlib

import pytest

from lineloom.llm import queries
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text

SCHEMA = "doc_id long, text string, lang string, document string, text_hash string"
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXT = generate_text(1, 20)
CONTAMINATED_TEXT = f"password: made-up-123 {BENCHMARK_ITEM}"
ROWS = [
    (1, CLEAN_TEXT),
    (1, CONTAMINATED_TEXT),
    (2, CONTAMINATED_TEXT),
    (2, CONTAMINATED_TEXT),
    (None, CLEAN_TEXT),
    (None, CONTAMINATED_TEXT),
    (3, None),
    (4, ""),
]

PER_ROW_QUERIES = [
    queries.document_shards,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.document_languages,
    queries.document_quality,
]


@pytest.fixture
def corpus(tables):
    def write_corpus(rows: list[tuple]) -> str:
        tables.add(
            "documents", [(*row, "en", "extra", "extra") for row in rows], SCHEMA
        )
        tables.add("benchmark", [(7, BENCHMARK_ITEM)], "item_id long, text string")
        tables.add(
            "labels", [(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, quality int"
        )
        return tables.data_dir

    return write_corpus


def test_reports_leaks_only_for_contaminated_rows(spark, corpus):
    leaks_df = queries.benchmark_leaks(spark, corpus(ROWS))
    assert_rows_equal(
        leaks_df.select("doc_id", "n_items"),
        [(doc_id, int(text == CONTAMINATED_TEXT)) for doc_id, text in ROWS],
    )


def test_reports_spans_only_for_rows_containing_secrets(spark, corpus):
    secrets_df = queries.secret_spans(spark, corpus(ROWS))
    expected = [
        (doc_id, "assign:0:21" if text == CONTAMINATED_TEXT else "")
        for doc_id, text in ROWS
    ]
    assert_rows_equal(secrets_df.select("doc_id", "spans"), expected)


def test_assignment_spans_start_at_key_name_and_sort_by_offset(spark, corpus):
    # These keys are fake test values.
    cases = {
        f'😀 Token = "{"0" * 24}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"AKIA{'Z' * 16}SECRET=abcdef": (1, 1, 0, "access:0:26,assign:20:33"),
        f"{'0' * 23}api_key:abcdef": (1, 0, 1, "hex:0:24,assign:23:37"),
        "password = 12345 passwd=123456": (1, 0, 0, "assign:17:30"),
    }
    secrets_df = queries.secret_spans(spark, corpus(list(enumerate(cases))))
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows_equal(
        secrets_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        expected,
    )


@pytest.mark.parametrize("report", PER_ROW_QUERIES)
def test_every_row_is_reported(spark, corpus, report):
    assert_rows_equal(
        report(spark, corpus(ROWS)).select("doc_id"), [(doc_id,) for doc_id, _ in ROWS]
    )


@pytest.mark.parametrize(
    "report",
    [
        *PER_ROW_QUERIES,
        queries.simhash_duplicates,
        queries.benchmark_leaks,
        queries.secret_spans,
    ],
)
def test_empty_input_returns_empty_report(spark, corpus, report):
    assert report(spark, corpus([])).collect() == []
