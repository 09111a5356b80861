"""Finding and redacting secrets, with built-in functions only.

Three patterns give the base spans, which always stay. The randomness battery adds a span for every
long token that it cannot show to be structured. Offsets are code points, the end exclusive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    let,
    alias_columns,
    quoted,
    make_struct,
    with_computed_columns,
)
from lineloom.llm.joins import broadcast_if_small, row_key
from lineloom.llm.randomness import (
    run_randomness_tests,
    combine_p_values,
    detect_encoding,
    drop_structured_tokens,
)
from lineloom.session import stage_as_table


class Rule(NamedTuple):
    """The secret is the pattern's `group`, which ends the match, if it has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


# A value assigned to a telling name, a cloud access key id, and a long run of hex digits.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": Rule(_ASSIGNMENT, 2, 6),
    "access": Rule("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": Rule("[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*BASE_RULES, RANDOM)


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """One row per span: `doc_id`, `kind`, `start`, `end`, and for random tokens their `encoding` and `p_value`.

    Spans of one kind are leftmost and do not overlap; those of different kinds may. The secrets
    themselves are not returned, shuffled or staged. Null and empty texts have no spans, null ids
    are carried along, and repeated rows give their spans once. `text_hash` tells texts of one id apart.
    The whole match runs from `match_start` to `end`; for an assignment it includes the name before the value.
    """
    spans = _find_secret_spans(docs, min_token_length, false_discovery_rate)
    return spans.select(
        "document.doc_id",
        "kind",
        "start",
        "end",
        "encoding",
        "p_value",
        "document.text_hash",
        "match_start",
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    min_token_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """All documents, with `placeholder` in place of each run of text that `find_secrets` covers. Null stays null."""
    # Secrets are ASCII. Cutting by bytes takes constant time, where cutting by characters would scan the text.
    in_bytes = alias_columns(start=F.col("end_byte") - F.col("length"), end="end_byte")
    spans = _find_secret_spans(docs, min_token_length, false_discovery_rate).select(
        "document", *in_bytes
    )
    earlier = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("reach", F.max("end").over(earlier))
    clean_before = make_struct(start=F.coalesce("reach", F.lit(0)), end="start")
    opens_run = F.isnull("reach") | (F.col("start") > F.col("reach"))
    edits = spans.groupBy("document").agg(
        *alias_columns(
            clean=F.sort_array(F.collect_list(F.when(opens_run, clean_before))),
            rest=F.max("end"),
        )
    )
    edits = stage_as_table(edits)
    edits = broadcast_if_small(edits, edits.select(F.explode("clean")).count())

    def redacted(text: Column) -> Column:
        parts = F.transform(
            "clean", lambda it: F.substr(text, it.start + 1, it.end - it.start)
        )
        whole = F.array_append(parts, F.substr(text, F.col("rest") + 1))
        return F.array_join(whole.cast("array<string>"), placeholder)

    rows = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        row_key(docs).alias("document"),
    )
    text = F.when(
        F.isnotnull("rest"), let(F.make_valid_utf8("row.text").cast("binary"), redacted)
    )
    edited = F.col("row").withField("text", F.coalesce(text, "row.text"))
    return (
        rows.join(edits, "document", "left").select(edited.alias("row")).select("row.*")
    )


def _find_secret_spans(
    docs: DataFrame, min_token_length: int, false_discovery_rate: float
) -> DataFrame:
    if min_token_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_token_length must be at least 2, and false_discovery_rate between 0 and 1"
        )
    tokens = Rule(
        f"[A-Za-z0-9+/_-]{{{min_token_length},}}={{0,2}}", 0, min_token_length
    )
    found = stage_as_table(_match_rules(docs, BASE_RULES | {RANDOM: tokens}))
    tested = found.filter(F.col("p_value").isNotNull())
    return found.filter(F.col("kind") != RANDOM).unionByName(
        drop_structured_tokens(tested, false_discovery_rate)
    )


def _match_rules(docs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """The matches of all rules from one scan, the tokens among them tested."""
    listed = F.concat(
        *[_ordered_rule_matches(kind, rule) for kind, rule in rules.items()]
    )
    found = docs.select(row_key(docs).alias("document"), "text").select(
        "document", F.inline(listed)
    )
    token = F.rtrim("secret", F.lit("="))
    found = with_computed_columns(
        found, encoding=F.when(F.col("kind") == RANDOM, detect_encoding(token))
    )
    p_value = F.when(
        F.col("encoding").isNotNull(),
        combine_p_values(run_randomness_tests(token, F.col("encoding"))),
    )
    measured = found.withColumns(
        {
            "length": F.length("secret"),
            "token_hash": F.xxhash64(token),
            "p_value": p_value,
        }
    )

    so_far = Window.partitionBy("document", "kind").orderBy("number")
    return (
        measured.drop("secret")
        .repartition("document")
        .dropDuplicates(["document", "kind", "number"])
        .withColumn("end", F.sum("advance.chars").over(so_far).cast("int"))
        .withColumn("end_byte", F.sum("advance.bytes").over(so_far).cast("int"))
        .filter(F.col("length") >= F.col("min_length"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .drop("number", "advance", "match_length", "min_length")
    )


def _ordered_rule_matches(kind: str, rule: Rule) -> Column:
    """A rule's matches, each with the `advance` from the previous match's end to its own."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def described(piece: Column, number: Column) -> Column:
        passed = F.concat(piece.gap, piece.match)
        advance = make_struct(chars=F.length(passed), bytes=F.octet_length(passed))
        lengths = {
            "match_length": F.length(piece.match),
            "min_length": F.lit(rule.min_length),
        }
        return make_struct(
            kind=F.lit(kind),
            number=number,
            advance=advance,
            secret=piece.secret,
            **lengths,
        )

    matches = F.transform(
        F.filter(pieces, lambda piece: piece.match.isNotNull()), described
    )
    return F.when(F.rlike("text", pattern), matches).otherwise(F.array())
