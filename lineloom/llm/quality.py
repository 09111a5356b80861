"""A positive-unlabelled (PU) quality classifier, trained on trusted positives and unlabelled text.

The class prior, the fraction of positives in the unlabelled data, is estimated first, following Garg et al.
(2021). A logistic model then minimises the non-negative unbiased risk (Kiryo et al., 2017): the loss on
negatives is the loss on unlabelled text minus the positives' contribution, constrained to be non-negative.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.batches import map_batches, text_bytes
from lineloom.llm.sampling import sample_per_class
from lineloom.llm.text_features import MEASURES, WORD_BUCKETS, text_features

_STEPS = 300
_LEARNING_RATE = 0.1
# Minimum ridge penalty; 1 / (number of positives) is used instead if that is larger.
_RIDGE = 0.004
# The few text measures are scaled up relative to the many word frequencies, so the ridge penalises them less.
_MEASURE_GAIN = 3.0
_MIN_SPREAD = 0.02
_PRIOR_CUTS = 46
_CLEAR_DEVIATIONS = 3.5
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """The estimated class prior, the centre and spread of the positives' text measures, and the model weights."""

    prior: float
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (_design_matrix(features, self.centre, self.spread) * self.weights).sum(
                axis=1, dtype=np.float64
            )
        )


def train_quality_model(
    positives: DataFrame, unlabelled: DataFrame, max_training_rows: int = 12_000
) -> QualityModel:
    """Train on the `text` column of both inputs, using at most `max_training_rows` distinct texts, half from each.

    Only the sample's features, about 2 kB per row, are collected to the driver. If either input has
    fewer than two texts, no model can be fitted and every score is 0.5.
    """
    dfs_by_class = {"positive": positives, "unlabelled": unlabelled}
    positive_texts, unlabelled_texts = (
        df.select(F.lit(name).alias("class"), text_bytes())
        for name, df in dfs_by_class.items()
    )
    class_counts = {name: df.count() for name, df in dfs_by_class.items()}
    sample = sample_per_class(
        positive_texts.unionByName(unlabelled_texts),
        class_counts,
        max_training_rows // 2,
        _with_features,
    )
    feature_table = sample.toArrow().sort_by("draw")
    features = np.frombuffer(
        b"".join(feature_table["features"].to_pylist()), np.float32
    )
    features = features.reshape(-1, MEASURES + WORD_BUCKETS)
    is_positive = feature_table["class"].to_numpy() == "positive"
    return fit(features[is_positive], features[~is_positive])


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column, the estimated probability that the full `text` is high quality.

    A null text gets the same score as an empty one. No shuffle is required.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.scores(np.stack([text_features(text) for text in texts.to_pylist()]))
        )

    return docs.withColumn("score", F.arrow_udf(score, "double")(text_bytes()))


def fit(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model to the `text_features` matrices of the positive and unlabelled samples."""
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel(
            0.5,
            np.zeros(MEASURES),
            np.ones(MEASURES),
            np.zeros(1 + 2 * MEASURES + WORD_BUCKETS),
        )
    centre = np.median(positives[:, :MEASURES], axis=0)
    spread = positives[:, :MEASURES].std(axis=0) + _MIN_SPREAD
    x_pos = _design_matrix(positives, centre, spread)
    x_unl = _design_matrix(unlabelled, centre, spread)
    prior = estimate_prior(x_pos, x_unl)

    def compute_risk_gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = x_pos @ weights
        unl_logits = x_unl @ weights
        neg_class_risk = (
            np.logaddexp(0, unl_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        neg_class_grad = _sigmoid(unl_logits) @ x_unl / len(x_unl) - prior * _sigmoid(
            pos_logits
        ) @ x_pos / len(x_pos)
        # A risk below zero indicates overfitting, so switch to gradient ascent on that term.
        return (
            -neg_class_grad
            if neg_class_risk < 0
            else neg_class_grad - prior * _sigmoid(-pos_logits) @ x_pos / len(x_pos)
        )

    return QualityModel(
        prior, centre, spread, _optimize_adam(compute_risk_gradient, x_pos)
    )


def estimate_prior(x_pos: np.ndarray, x_unl: np.ndarray) -> float:
    """Estimate the class prior: the fraction of positives in the unlabelled sample `x_unl`.

    The estimate is the fraction of `x_unl` ranked above a threshold, divided by that of `x_pos`. Each
    half of the rows is ranked by a positive-vs-unlabelled discriminator fitted on the other half. The
    threshold is the lowest one whose ratio no higher threshold reduces significantly (Lepski's rule).
    """
    pos_ranks, unl_ranks = [], []
    for fold in (0, 1):
        weights = _fit_discriminator(x_pos[1 - fold :: 2], x_unl[1 - fold :: 2])
        pos_logits = np.sort(x_pos[fold::2] @ weights)
        pos_ranks.append(
            np.searchsorted(pos_logits, pos_logits, "right") / len(pos_logits)
        )
        unl_ranks.append(
            np.searchsorted(pos_logits, x_unl[fold::2] @ weights, "right")
            / len(pos_logits)
        )
    thresholds = np.linspace(0, 0.9, _PRIOR_CUTS)[:, None]
    pos_tail, unl_tail = (
        (np.concatenate(ranks) > thresholds).mean(axis=1)
        for ranks in (pos_ranks, unl_ranks)
    )
    ratios = np.clip(unl_tail / pos_tail, *_PRIOR_RANGE)
    for i, ratio in enumerate(ratios):
        # Each fold trains the model that ranks the other, which doubles the variance.
        variance_scale = 2 * (ratio**2 / len(x_pos) + ratio / len(x_unl))
        std_errors = np.sqrt(variance_scale * (1 / pos_tail[i:] - 1 / pos_tail[i]))
        if np.all(ratio - ratios[i:] <= _CLEAR_DEVIATIONS * std_errors):
            break
    return float(ratio)


def _with_features(texts: DataFrame) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> dict:
        features = [text_features(text).tobytes() for text in batch["text"].to_pylist()]
        return {"class": batch["class"], "draw": batch["draw"], "features": features}

    return map_batches(
        texts, extract_features, "class string, draw long, features binary"
    )


def _design_matrix(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Stack an intercept, each measure's excess above and below the positives' typical range, and word frequencies."""
    deviations = (features[:, :MEASURES] - centre) / spread
    excess = _MEASURE_GAIN * np.arcsinh(
        np.maximum(np.hstack([deviations, -deviations]) - 1, 0)
    )
    return np.hstack(
        [np.ones((len(features), 1)), excess, features[:, MEASURES:]], dtype=np.float32
    )


def _fit_discriminator(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(x_unl @ weights) @ x_unl / len(x_unl) - _sigmoid(
            -(x_pos @ weights)
        ) @ x_pos / len(x_pos)

    return _optimize_adam(compute_gradient, x_pos)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], x_pos: np.ndarray
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and a ridge penalty on all weights but the intercept."""
    weights, first_moment, second_moment = np.zeros((3, x_pos.shape[1]), np.float32)
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights)
        gradient[1:] += max(_RIDGE, 1 / len(x_pos)) * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
