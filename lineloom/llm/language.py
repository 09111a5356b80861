"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed character n-grams
of the whole text. The SVMs are trained in parallel, one per task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.batches import STRETCH, map_batches, text_bytes
from lineloom.llm.sampling import sample_per_class

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}

# These two limits keep a model below 400 MB even if no languages share a family.
MAX_LANGUAGES = 110
_FEATURE_BITS = 14

_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 4
# Each training text is augmented with excerpts of these lengths, so that short texts get wide margins too.
_EXCERPT_CHARS = (12, 24, 80)
_COST = 1.0
_MAX_EPOCHS = 20
_TOLERANCE = 0.1

ClassPair = tuple[tuple[str, ...], tuple[str, ...]]
Profile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family, and the SVM weights for each pair of families or related languages.

    A positive margin favours the first class of a pair.
    """

    families: list[tuple[str, ...]]
    machines: dict[ClassPair, np.ndarray]

    def predict(self, text: bytes) -> tuple[str, float]:
        profile = _ngram_profile(text.decode(errors="replace"))
        if profile is None or not self.families:
            return UNDETERMINED, 0.0
        family, family_score = self._winner(self.families, profile)
        (language,), language_score = self._winner(
            [(language,) for language in family], profile
        )
        return language, family_score * language_score

    def _winner(
        self, candidates: list[tuple[str, ...]], profile: Profile
    ) -> tuple[tuple[str, ...], float]:
        """Return the candidate with the largest minimum pairwise margin, and its estimated probability p.

        Under squared hinge loss, a margin estimates 2p - 1.
        """
        indices, values = profile
        min_margins = dict.fromkeys(candidates, np.inf)
        for first, second in combinations(candidates, 2):
            margin = float(self.machines[first, second][indices] @ values)
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best_class = max(min_margins, key=min_margins.get)
        return best_class, min(max((min_margins[best_class] + 1) / 2, 0.0), 1.0)


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = 4000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `max_training_rows` distinct texts, split evenly across languages.

    Rows with a null language or no letters are ignored. If there are no usable rows, the model
    predicts `UNDETERMINED` for every text.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("class"), text_bytes()
    ).dropna(subset="class")
    class_counts = dict(labelled.groupBy("class").count().take(MAX_LANGUAGES + 1))
    if len(class_counts) > min(MAX_LANGUAGES, max_training_rows):
        raise ValueError(
            f"a model takes at most {MAX_LANGUAGES} languages, and needs a training row for each"
        )
    groups = _group_by_family(sorted(class_counts), families)
    class_pairs = [
        *combinations(groups, 2),
        *[((a,), (b,)) for group in groups for a, b in combinations(group, 2)],
    ]
    if not class_pairs:
        return LanguageModel(groups, {})

    def fit_pair(examples: pa.Table) -> pa.Table:
        pair_id = examples["duel"][0].as_py()
        return pa.table(
            {
                "duel": [pair_id],
                "weights": [
                    _fit_svm(
                        examples.sort_by("draw"), class_pairs[pair_id][0]
                    ).tobytes()
                ],
            }
        )

    pair_id_cols = [
        F.when(F.col("class").isin(*first, *second), pair_id)
        for pair_id, (first, second) in enumerate(class_pairs)
    ]
    sample = sample_per_class(
        labelled, class_counts, max_training_rows // len(class_counts), _with_profiles
    )
    examples = sample.withColumn(
        "duel", F.explode(F.array_compact(F.array(*pair_id_cols)))
    )
    weights = dict(
        examples.groupBy("duel")
        .applyInArrow(fit_pair, "duel long, weights binary")
        .collect()
    )
    return LanguageModel(
        groups,
        {
            pair: np.frombuffer(weights[pair_id], np.float32)
            for pair_id, pair in enumerate(class_pairs)
        },
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` column and its `score` from 0 to 1, without a shuffle.

    The prediction uses the full `text` and no other column. A text that is null or has no letters is
    `UNDETERMINED`, with score 0. Ties go to the language that sorts first.
    """
    prediction = _make_predict_udf(docs, model)(text_bytes())
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose language score is at least `min_score`, which must be positive.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        _make_predict_udf(docs, model)(text_bytes())["score"] >= min_score
    )


def _make_predict_udf(docs: DataFrame, model: LanguageModel):
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.machines)
    )

    def predict(texts: pa.Array) -> pa.Array:
        predictions = map(
            LanguageModel(*broadcast_model.value).predict, texts.to_pylist()
        )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return F.arrow_udf(predict, "lang string, score double")


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> list[tuple[str, ...]]:
    family_by_code = {
        code: (name,) for name, codes in families.items() for code in codes.split()
    }
    languages_by_family = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_code.get(language, language), []
        ).append(language)
    return [tuple(group) for group in languages_by_family.values()]


def _ngram_profile(text: str) -> Profile | None:
    """Return a sparse (indices, values) vector of hashed n-grams, or None if the text has no letters.

    N-grams cover letters and word boundaries. Values are the square roots of their relative frequencies.
    """
    padded = f" {text.lower()} "
    counts = 0
    has_letter = False
    for start in range(0, len(padded), STRETCH):
        code_points = np.frombuffer(
            padded[start : start + STRETCH].encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        has_letter |= is_letter.any()
        code_points = np.where(is_letter, code_points, ord(" "))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        ngram_hashes = [np.zeros(len(code_points) + 1, np.uint32)]
        for order in range(_MAX_NGRAM_SIZE):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[order:]) * np.uint32(0x9E3779B1)
            )
        counts = counts + np.bincount(
            np.concatenate(ngram_hashes[1:]) >> 32 - _FEATURE_BITS, minlength=_FEATURES
        )
    if not has_letter:
        return None
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


def _excerpts(text: str) -> Iterator[str]:
    yield text
    for index, size in enumerate(_EXCERPT_CHARS, 1):
        start = text.find(" ", index * len(text) // (len(_EXCERPT_CHARS) + 1))
        end = text.find(" ", start + size)
        if 0 <= start < end:
            yield text[start:end]


def _with_profiles(texts: DataFrame) -> DataFrame:
    """Compute n-gram profiles for each text and its excerpts.

    Profile size is bounded by the feature space, regardless of text length.
    """

    def serialize_profiles(text: bytes) -> list[tuple[bytes, bytes]]:
        profiles = filter(
            None, map(_ngram_profile, _excerpts(text.decode(errors="replace")))
        )
        return [
            (indices.astype(np.int16).tobytes(), values.tobytes())
            for indices, values in profiles
        ]

    def extract_features(batch: pa.RecordBatch) -> dict:
        profiles_type = pa.list_(
            pa.struct({"features": pa.binary(), "values": pa.binary()})
        )
        profiles = pa.array(
            map(serialize_profiles, batch["text"].to_pylist()), profiles_type
        )
        return {"class": batch["class"], "draw": batch["draw"], "profiles": profiles}

    return map_batches(
        texts,
        extract_features,
        "class string, draw long, profiles array<struct<features:binary,values:binary>>",
    )


def _fit_svm(examples: pa.Table, positive_labels: tuple[str, ...]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    samples = [
        (
            1.0 if language in positive_labels else -1.0,
            np.frombuffer(indices, np.int16),
            np.frombuffer(values, np.float32),
        )
        for language, profiles in zip(
            examples["class"].to_pylist(), examples["profiles"].to_pylist()
        )
        for indices, values in map(dict.values, profiles)
    ]
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(samples)
    ridge = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(samples)).tolist():
            sign, indices, values = samples[i]
            gradient = (
                sign * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
