"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lineloom.llm import queries
from lineloom.llm.chat import (
    TEMPLATE,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
)
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
OTHER = ChatTemplate("[(", "::=", "$end.", separator="", reserved=("###",))


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, results = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        results.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return results


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    parts = [
        *TEMPLATE.markers,
        *OTHER.markers,
        "<|endoftext|>",
        *"\\<>/#$[:\n 😀",
        "turn",
        "$1",
        "\\n",
        "ok",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(400)]
    return [
        (max(n % 9, 2), n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def test_formats_text_and_sets_loss_flags(spark):
    turns_df = make_dataframe(
        spark, SCHEMA, [(1, 7, "assistant", r"a\b"), (1, 2, "user", "say </turn>")]
    )
    (row,) = format_conversations(turns_df, ChatTemplate(train_turn_end=True)).collect()
    assert (
        row.text
        == "<turn>user<text>say <\\/turn></turn>\n<turn>assistant<text>a\\\\b</turn>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a\\\\b",
        "</turn>",
    ]
    assert row.violations == []


@pytest.mark.parametrize("hot", [False, True])
def test_reports_each_role_order_violation(spark, request, hot):
    if hot:
        request.getfixturevalue("as_if_large")
    conversations = [
        "system user assistant tool assistant",
        "assistant",
        "user user assistant user",
        "user bot assistant",
    ]
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(conversations)
        for turn, role in enumerate(roles.split())
    ]
    violations_df = format_turns(make_dataframe(spark, SCHEMA, rows)).dropna(
        subset="violation"
    )
    expected = [
        (1, 0, "bad_opening"),
        (2, 1, "bad_transition"),
        (2, 3, "bad_ending"),
        (3, 1, "unknown_role"),
    ]
    assert_rows_equal(
        violations_df.select("conv_id", "position", "violation"), expected
    )


def test_template_supports_custom_roles(spark):
    template = ChatTemplate(
        roles={"poet": Role(("poet",), may_open=True, may_close=True, trained=True)}
    )
    turns_df = make_dataframe(spark, SCHEMA, [(1, 0, "poet", "a"), (1, 1, "poet", "b")])
    (row,) = format_conversations(turns_df, template).collect()
    assert row.violations == [] and [
        segment.text for segment in row.segments if segment.loss
    ] == ["a", "b"]


@pytest.mark.parametrize(
    ("template", "hot"), [(TEMPLATE, False), (TEMPLATE, True), (OTHER, False)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, request, template, hot):
    if hot:
        request.getfixturevalue("as_if_large")
    edge_case_rows = [
        (None, 1, "user", None),
        (None, None, "assistant", "z"),
        (20, 1, None, "x" * 300_000),
        (21, 1, "<text>\\", ""),
    ]
    rows = [
        *make_edge_case_turns(),
        *edge_case_rows,
        *[(22, 5, "assistant", text) for text in "baa"],
    ]
    rows += [(23, turn, "assistant", str(turn)) for turn in range(2500)]
    digests_df = queries.chat_digests(
        with_conflicting_columns(make_dataframe(spark, SCHEMA, rows)), template
    )
    assert_rows_equal(
        digests_df.select(digests_df.columns[:5]), compute_expected_digests(rows)
    )


def test_parts_respect_turn_limit_and_escape_injected_markers(spark):
    parts_df = format_conversations(
        make_dataframe(spark, SCHEMA, make_edge_case_turns()), part_turns=10
    )
    for text, num_turns in collect_sorted_rows(
        parts_df.select("text", F.size("segments") / 4)
    ):
        assert (
            num_turns <= 10
            and [text.count(marker) for marker in TEMPLATE.markers] == [num_turns] * 3
        )
        assert "<|endoftext|>" not in text


@pytest.mark.parametrize(
    "markers",
    [
        ("###", "<a>", "<b>"),
        ("<a>", "<a>", "<b>"),
        ("<a>", ">b]", "<c>"),
        ("<", "[b]", "(c)"),
    ],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_chat_digests_on_sample_and_empty_tables(spark, sample_dir):
    digests_df = queries.chat_digests(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    expected = compute_expected_digests(
        read_table_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows_equal(digests_df.select(digests_df.columns[:5]), expected)
    plan = get_executed_plan(digests_df)
    assert "Python" not in plan and plan.count("ENSURE_REQUIREMENTS") == 1
    assert queries.chat_digests(make_dataframe(spark, SCHEMA, [])).count() == 0
