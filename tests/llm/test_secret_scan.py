"""Tests for secret detection against reference regexes, and for randomness checks on keys and non-secret tokens.

All keys and passwords in this file are fake test values.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lineloom.llm import queries, randomness
from lineloom.llm.secret_scan import find_secrets, redact_secrets
from tests.builders import evaluate_expression, make_dataframe
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
NON_SECRET_TEXTS = [
    "internationalizationally",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_RETRY_COUNT_EXCEEDED",
    "com/articles/2024/03/how-to-bake-bread",
    "0123456789abcdef0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "deadbeef00" * 4,
    "3141592653589793238462643383",
    "-" * 40,
]


def compute_expected_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def test_base_spans_match_reference_regexes(spark):
    parts = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        "😀",
        "\n",
        " ",
        "AKIA",
        "0" * 8,
        "Z" * 8,
        "abcdef",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        "Secret:12345",
        f"{generate_text(1, 80_000)} passwd='hunter22'",
    ]
    texts += [
        "".join(
            random.Random(seed).choices(
                parts, [6, 3, 1, 8, 2, 2, 1, 1, 2, 4, 14, 5, 6, 1], k=60
            )
        )
        for seed in range(200)
    ]
    secrets_df = find_secrets(documents(spark, texts, more=[(20, texts[20])])).filter(
        "kind != 'random'"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in compute_expected_spans(text)
    ]
    assert_rows_equal(secrets_df.select("doc_id", "kind", "start", "end"), expected)
    assert min(Counter(span[1] for span in expected).values()) > 20


def test_randomness_checks_flag_keys_in_every_encoding_without_false_positives(spark):
    keys = [
        generate_fake_key(seed, encoding, 24 + seed)
        for encoding in randomness.ENCODINGS
        for seed in range(50)
    ]
    secrets_df = find_secrets(
        documents(spark, [f"é {token} ." for token in [*NON_SECRET_TEXTS, *keys]])
    ).filter("kind = 'random'")
    flagged = collect_sorted_rows(secrets_df, "doc_id", "start", "end")
    assert set(flagged) <= {
        (doc_id, 2, 2 + len(key))
        for doc_id, key in enumerate(keys, len(NON_SECRET_TEXTS))
    }
    assert len(flagged) >= 0.99 * len(keys)


def test_lower_false_discovery_rate_flags_borderline_random_key(spark):
    # In simulation, 1 in 900 random keys repeats its symbols as often as this one.
    docs_df = documents(spark, [generate_fake_key(1, "base64", 42)])
    assert [
        find_secrets(docs_df, false_discovery_rate=rate).count()
        for rate in (0.01, 0.001)
    ] == [0, 1]


def test_p_values_match_reference_formulas(spark):
    token = generate_fake_key(3, "hex", 64)
    text_col = F.col("text")
    (p_values,) = evaluate_expression(
        spark,
        randomness.run_randomness_tests(text_col, randomness.detect_encoding(text_col)),
        [token],
    )
    centred = [int(digit, 16) - 7.5 for digit in token]
    sign_changes = sum(a * b < 0 for a, b in pairwise(centred))
    correlation = sum(a * b for a, b in pairwise(centred)) / 21.25
    half_chi2 = (
        sum((token.count(digit) - 4) ** 2 / 4 for digit in "0123456789abcdef") / 2
    )
    chi2_cdf = sum(
        half_chi2 ** (7.5 + term) * math.exp(-half_chi2) / math.gamma(8.5 + term)
        for term in range(100)
    )
    assert p_values["runs"] == pytest.approx(
        math.erfc(abs(2 * sign_changes - 63) / math.sqrt(126)), rel=0.01
    )
    assert p_values["serial"] == pytest.approx(
        math.erfc(abs(correlation) / math.sqrt(126)), rel=0.01
    )
    assert p_values["symbols"] == pytest.approx(1 - chi2_cdf, rel=0.02)


def test_threshold_is_per_token_length_and_ignores_duplicates(spark):
    short_tokens = [(i, 20, 1e-9) for i in range(8)] + [(8, 20, 0.004), (9, 20, 0.5)]
    long_tokens = (
        [(i, 40, 0.5) for i in range(10, 18)]
        + [(18, 40, 0.004)]
        + [(19, 40, 1e-9)] * 50
    )
    tokens_df = make_dataframe(
        spark, "token_hash long, length int, p_value double", short_tokens + long_tokens
    )
    filtered_df = randomness.drop_structured_tokens(tokens_df, 0.01)
    assert sorted(
        token_hash for (token_hash,) in collect_sorted_rows(filtered_df, "token_hash")
    ) == list(range(9, 19))


@pytest.mark.parametrize("large", [False, True])
def test_redacts_only_secrets(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    key = generate_fake_key(4, "base64", 42)
    digest = generate_fake_key(2, "hex", 40)
    cases = {
        f'😀 token = "{digest}" and {key}==.': '😀 token = "[REDACTED]" and [REDACTED].',
        f"secret:x.{digest}.{digest}.y z": "secret:[REDACTED] z",
        digest: "[REDACTED]",
    }
    extra_rows = [(doc_id, text) for doc_id in (1, 1, None) for text in cases]
    docs_df = documents(spark, EDGE_CASE_TEXTS, extra_rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(doc_id, cases[text]) for doc_id, text in extra_rows],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(documents(spark, [])).count() == 0


def test_query_reports_base_spans_and_their_digest(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), compute_expected_spans(
            text, whole_matches=True
        )
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS
        )
        assert row.n_random <= row.n_hex
    assert not rows_by_id
