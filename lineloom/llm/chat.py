"""Format conversations for training using only built-in functions.

A template defines the markers and a finite-state machine over roles, whose state is the role of the
previous turn. Turns are validated and formatted row by row, so a very long conversation can be
spread across many tasks.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import first_matching_label, alias_columns, make_struct
from lineloom.operators.ordered import (
    running_sum,
    with_previous_row,
    with_running_aggregates,
)
from lineloom.operators.skew import transform_with_hot_key_split

ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A state in the role state machine: its allowed transitions and whether it can start or end a conversation."""

    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    trained: bool = False


ROLES = {
    "system": Role(followed_by=("user",), may_open=True),
    "user": Role(followed_by=("assistant",), may_open=True),
    "assistant": Role(followed_by=("user", "tool"), may_close=True, trained=True),
    "tool": Role(followed_by=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `text_start`, text, `turn_end` and `separator`.

    Roles and texts are escaped so that they never contain markers or `reserved` strings: backslashes
    are doubled, and a backslash is inserted after the first character of each such string. The loss
    mask covers the text of trained roles, plus their `turn_end` if `train_turn_end` is set.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    train_turn_end: bool = False
    roles: Mapping[str, Role] = field(default_factory=ROLES.copy)

    def __post_init__(self):
        if any(
            len(token) < 2 or ESCAPE in token
            for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "markers and reserved strings need two or more characters, and no backslash"
            )
        overlaps = (
            left.startswith(right, offset) or right.startswith(left[offset:])
            for (i, left), (j, right) in product(enumerate(self.markers), repeat=2)
            for offset in range(i == j, len(left))
        )
        if any(overlaps) or any(marker[0] in self.separator for marker in self.markers):
            raise ValueError(
                "markers must not overlap each other, themselves or the separator"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        token_pattern = "|".join(map(re.escape, (*self.markers, *self.reserved)))
        return F.regexp_replace(
            F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE)),
            f"(?s)(?={token_pattern}).",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array with one (`role`, `text`) struct per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.split_part(raw_turn, F.lit(self.turn_start), F.lit(2))
            role, text = (
                self.unescape(F.split_part(body, F.lit(self.text_start), F.lit(part)))
                for part in (1, 2)
            )
            return make_struct(role=role, text=text)

        chunks = F.split(formatted_text, re.escape(self.turn_end))
        return F.transform(
            F.filter(chunks, lambda chunk: chunk.contains(self.turn_start)), parse_turn
        )


TEMPLATE = ChatTemplate()


def format_turns(turns_df: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Return the zero-based `position`, `segments` and any `violation` of each (`conv_id`, `turn`, `role`, `text`) row.

    Each segment has a `text` and a `loss` flag. A violation is 'unknown_role', 'bad_opening',
    'bad_transition' or 'bad_ending'; invalid turns are still formatted. Rows are not deduplicated.
    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation.
    """
    return _format_by_conversation_size(turns_df, template, lambda df: df)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Return the formatted `text`, `segments` and `violations` per `conv_id` and `part` of up to `part_turns` turns.

    Concatenating the parts in order gives the full conversation. See `format_turns` for how null,
    duplicate and invalid rows are handled.
    """
    return _format_by_conversation_size(
        turns_df, template, lambda df: _group_into_parts(df, part_turns)
    )


def _format_by_conversation_size(
    turns_df: DataFrame,
    template: ChatTemplate,
    postprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Format and `postprocess` turns, handling hot-key conversations separately so the rest need only one shuffle."""
    key_cols = ["conv_id"]
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    prepared_df = turns_df.select(
        *key_cols,
        *alias_columns(unnumbered=F.isnull("turn"), turn="turn"),
        *string_cols,
    )
    output_cols = alias_columns(
        position=F.col("number") - 1,
        segments=_segments(template),
        violation=_violation(template.roles),
    )

    def format_subset(df: DataFrame, hot: bool) -> DataFrame:
        numbered_df = with_running_aggregates(
            df,
            key_cols,
            ["unnumbered", "turn", "role", "text"],
            hot,
            number=running_sum(F.lit(1)),
        )
        lagged_df = with_previous_row(numbered_df, key_cols, ["number"], ["role"], hot)
        if hot:
            # Safe to broadcast: there is at most one hot conversation per shuffle partition.
            turn_counts_df = F.broadcast(
                df.groupBy(F.struct(*key_cols).alias("conversation")).count()
            )
            with_count_df = lagged_df.join(
                turn_counts_df, F.struct(*key_cols) == F.col("conversation")
            )
        else:
            with_count_df = lagged_df.withColumn(
                "count", F.count("*").over(Window.partitionBy(*key_cols))
            )
        return postprocess(with_count_df.select(*key_cols, *output_cols))

    return transform_with_hot_key_split(prepared_df, key_cols, format_subset)


def _group_into_parts(formatted_df: DataFrame, part_turns: int) -> DataFrame:
    parts_df = (
        formatted_df.groupBy(
            "conv_id", F.floor(F.col("position") / part_turns).alias("part")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "violation", "segments"))
            ).alias("turns")
        )
        .withColumn("segments", F.flatten("turns.segments"))
    )
    invalid_turns = F.filter("turns", lambda turn: turn.violation.isNotNull())
    violations = F.transform(invalid_turns, lambda turn: turn.dropFields("segments"))
    text = F.array_join("segments.text", "")
    return parts_df.select(
        "conv_id",
        "part",
        *alias_columns(text=text, segments="segments", violations=violations),
    )


def _segments(template: ChatTemplate) -> Column:
    is_trained_role = F.col("role").isin(
        [name for name, role in template.roles.items() if role.trained]
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    return F.array(
        make_struct(text=header, loss=F.lit(False)),
        make_struct(text=template.escape(F.col("text")), loss=is_trained_role),
        make_struct(
            text=F.lit(template.turn_end),
            loss=is_trained_role & F.lit(template.train_turn_end),
        ),
        make_struct(text=F.lit(template.separator), loss=F.lit(False)),
    )


def _violation(roles: Mapping[str, Role]) -> Column:
    current_role = F.col("role")
    previous_role = F.col("previous.role")
    is_valid_transition = F.coalesce(
        *[
            F.when(previous_role == name, current_role.isin(*role.followed_by))
            for name, role in roles.items()
        ]
    )
    is_valid_start = current_role.isin(
        [name for name, role in roles.items() if role.may_open]
    )
    is_valid_end = current_role.isin(
        [name for name, role in roles.items() if role.may_close]
    )
    return first_matching_label(
        [
            ("unknown_role", ~current_role.isin(*roles)),
            ("bad_opening", previous_role.isNull() & ~is_valid_start),
            ("bad_transition", ~is_valid_transition),
            ("bad_ending", (F.col("number") == F.col("count")) & ~is_valid_end),
        ]
    )
