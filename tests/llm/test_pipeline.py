"""End-to-end tests that the packed sequences reflect every pipeline stage. The password is a fake test value."""

import pytest

import corpus_pipeline
from lineloom.llm import queries
from tests.builders import make_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)


def rows(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, "en" if doc_id % 2 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]


@pytest.fixture
def corpus(tables):
    tables.add("benchmark", [(1, BENCHMARK_ITEM)], "item_id long, text string")
    return tables


def test_applies_every_stage_and_keeps_clean_documents(spark, corpus):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10)} | {
        10: generate_text(10, 60_000)
    }
    rejected_texts = {
        20: None,
        21: "",
        22: "1234 !?",
        23: clean_texts[1].upper(),
        24: f"{clean_texts[10]} more",
        25: f"{generate_text(25, 9)} {BENCHMARK_ITEM}",
    }
    corpus.add(
        "documents",
        rows(clean_texts | rejected_texts | {30: "my password: made-up-123 ok"})
        + rows(clean_texts)[:1],
        SCHEMA,
    )
    expected_df = queries.pack(
        make_dataframe(
            spark, SCHEMA, rows(clean_texts | {30: "my password: [REDACTED] ok"})
        )
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus.data_dir)
    ) == collect_sorted_rows(expected_df)


def test_all_stages_except_last_preserve_schema(spark, corpus):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows({1: "my password: made-up-123 ok"}))
    )
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = run_stage(spark, docs_df, corpus.data_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert [
            len(text) == n_chars
            for text, n_chars in collect_sorted_rows(result_df, "text", "n_chars")
        ] == [True]


def test_empty_corpus_returns_no_sequences(spark, corpus):
    corpus.add("documents", [], SCHEMA)
    assert corpus_pipeline.run(spark, corpus.data_dir).count() == 0
