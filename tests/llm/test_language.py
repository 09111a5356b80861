"""Tests for language identification, measured by accuracy on held-out text."""

import zlib

import pytest
from pyspark.sql import functions as F

from lineloom.llm import language, queries
from lineloom.llm.sampling import sample_per_class
from tests.builders import make_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la de co ma ra te os ción ll ñ",
    "pt": "la de co ma ra te os ção lh ã",
    "it": "la de co ma ra te gli zio tt è",
    "de": "en er ge be st in an sch ung ß",
    "nl": "en er ge be st in an ij oe aa",
    "xx": "жи ка ло ми ну то",
}
SCHEMA = "doc_id long, text string, lang string"


def make_documents(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (1, None, "es"),
        (2, "123", "de"),
        (None, "unlabelled words", None),
    ]
    return language.train_language_model(
        with_conflicting_columns(
            make_dataframe(
                spark, SCHEMA, make_documents(range(40), 60) * 2 + edge_case_rows
            )
        )
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert (
        model.families == [("de", "nl"), ("es", "it", "pt"), ("xx",)]
        and len(model.machines) == 3 + 1 + 3
    )
    predictions_df = language.with_language(
        make_dataframe(spark, SCHEMA, make_documents(range(100, 150), 12)), model
    )
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.25 AND 1").count()
        >= 297
    )


def test_handles_edge_cases_and_classifies_long_texts_in_full(spark, model):
    mostly_dutch = f"{generate_text(1, 60_000, SYLLABLES['es'])} {generate_text(2, 600_000, SYLLABLES['nl'])}"
    docs_df = documents(
        spark,
        [None, "", "12 !? 😀", mostly_dutch, "漢字だけの文"],
        more=[(None, generate_text(3, 30, SYLLABLES["pt"]))],
    )
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            language.with_language(docs_df, model), "doc_id", "lang_pred", "score"
        )
    }
    assert predictions[0] == predictions[1] == predictions[2] == ("und", 0.0)
    assert (predictions[3][0], predictions[None][0]) == ("nl", "pt") and predictions[4][
        0
    ] in SYLLABLES
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(3,), (None,)]


def test_empty_and_single_language_models(spark):
    empty_model, single_lang_model = (
        language.train_language_model(make_dataframe(spark, SCHEMA, rows))
        for rows in ([], [(1, "ja", "de")])
    )
    assert empty_model.predict(b"word") == ("und", 0.0) and single_lang_model.predict(
        b"word"
    ) == ("de", 1.0)
    assert language.with_language(documents(spark, []), single_lang_model).count() == 0
    assert collect_sorted_rows(
        language.filter_by_language_score(
            documents(spark, [None, "12", "word"]), empty_model
        ),
        "text",
    ) == [("word",)]


def test_breaks_ties_alphabetically(spark):
    untrained_model = language.train_language_model(
        make_dataframe(spark, SCHEMA, [(1, "", "nl"), (2, None, "de")])
    )
    assert untrained_model.predict(b"word") == ("de", 0.5)


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [("big", f"text {i % 500}") for i in range(1000)] + [("small", "only one")]
    sample = collect_sorted_rows(
        sample_per_class(
            make_dataframe(spark, "class string, text string", rows),
            {"big": 500, "small": 1},
            20,
            lambda texts: texts,
        ),
    )
    assert len({text for _, text, _ in sample}) == len(sample) == 21


def test_query_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {row[0] for row in rows if row[1]} == set(held_out_ids)
    assert sum(
        true_labels[doc_id] == lang_pred
        for doc_id, is_held_out, lang_pred, _ in rows
        if is_held_out
    ) >= 0.99 * len(held_out_ids)

    mislabelled_lang = F.when(F.col("doc_id").isin(held_out_ids), "zz").otherwise(
        F.col("lang")
    )
    mislabelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", mislabelled_lang
    )
    mislabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(queries.document_languages(spark, str(tmp_path))) == rows
