"""Tests for the positive-unlabelled (PU) quality classifier: class prior estimation and held-out accuracy."""

import numpy as np
import pytest

from lineloom.llm import quality, queries
from lineloom.llm.text_features import text_features
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def good(seed: int) -> str:
    return generate_text(seed, 40 + seed % 200)


def bad(seed: int) -> str:
    """Return deliberately corrupted synthetic text."""
    text = good(seed)
    return [text.upper(), text.replace(" ", " ## "), f"{text[:9]} " * 60][seed % 3]


def features(texts) -> np.ndarray:
    return np.stack([text_features(text.encode()) for text in texts])


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_prior_and_separates_classes_without_negative_labels(prior):
    unlabelled_texts = [
        good(seed) if seed < 1000 * prior else bad(seed) for seed in range(1000)
    ]
    model = quality.fit(
        features(map(good, range(1000, 1600))), features(unlabelled_texts)
    )
    assert model.prior == pytest.approx(prior, abs=0.06)
    assert np.mean(model.scores(features(map(good, range(2000, 2200)))) >= 0.7) > 0.95
    assert np.mean(model.scores(features(map(bad, range(2000, 2200)))) < 0.7) > 0.95


def test_scores_edge_case_rows(spark):
    positives_df = documents(spark, [*map(good, range(30)), None])
    model = quality.train_quality_model(
        positives_df,
        documents(spark, [*map(good, range(40)), *map(bad, range(20))]),
        50,
    )
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(1, 100_000)],
        more=[(None, "one"), (3, "one")],
    )
    scores = collect_sorted_rows(
        quality.with_quality(docs_df, model), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[3]


def test_scores_are_neutral_without_positive_examples(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert set(
        collect_sorted_rows(
            quality.with_quality(
                docs_df, quality.train_quality_model(empty_df, docs_df)
            ),
            "score",
        )
    ) == {(0.5,)}
    assert (
        quality.with_quality(
            empty_df, quality.train_quality_model(empty_df, empty_df)
        ).count()
        == 0
    )


def test_query_is_accurate_on_both_held_out_classes(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
