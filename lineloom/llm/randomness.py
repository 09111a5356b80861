"""Telling random tokens from structured ones, with built-in functions only.

Each token is tested against the hypothesis that its symbols were drawn uniformly and independently
from its encoding's alphabet. Words, identifiers, paths and counters fail the tests; keys do not.
"""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    first_matching_label,
    let,
    alias_columns,
    make_struct,
    translate,
)

# Alphabets in the order of their symbols' values, tried from the smallest.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "hex_upper": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[^a-zA-Z]")

# P-values are rounded up to this many steps per halving, which bounds the table of their counts.
_STEPS_PER_HALVING = 8
_SMALLEST_P = 2.0**-80


def detect_encoding(token: Column) -> Column:
    """The smallest encoding that can spell the token; null if none can, or if it has no letter.

    Letters alone are taken as base62, where their lack of digits counts against them.
    """
    has_digit = token.rlike("[0-9]")
    fits = [
        (
            name,
            token.rlike(f"^[{re.escape(alphabet)}]+$")
            & (has_digit | F.lit(len(alphabet) >= 62)),
        )
        for name, alphabet in ENCODINGS.items()
    ]
    return F.when(token.rlike("[a-zA-Z]"), first_matching_label(fits))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """P-values of the tests for uniform `symbols`, uniform character `classes`, `runs` and `serial` correlation."""
    alphabet = translate(encoding, ENCODINGS)
    size, length = F.length(alphabet), F.length(token)

    def tests(values: Column) -> Column:
        def count_of(symbol: Column) -> Column:
            return F.size(values) - F.size(F.array_remove(values, symbol))

        def neighbours(term: Callable[[Column, Column], Column]) -> Column:
            centred = F.transform(values, lambda value: value - (size + 1) / 2)
            return _sum(
                F.zip_with(
                    F.slice(centred, 1, length - 1),
                    F.slice(centred, 2, length - 1),
                    term,
                )
            )

        squares = _sum(
            F.transform(
                F.sequence(F.lit(1), size), lambda symbol: F.pow(count_of(symbol), 2)
            )
        )
        # A new run starts wherever the next symbol lies on the other side of the alphabet's middle.
        stays_less_changes = neighbours(lambda one, other: F.signum(one * other))
        covariance = neighbours(lambda one, other: one * other) / (
            (size * size - 1) / 12
        )
        return make_struct(
            symbols=_uniformity_tail(
                squares * size / length - length, size, length.cast("double")
            ),
            classes=_class_test(token, alphabet),
            runs=2 * _normal_tail(F.abs(stays_less_changes) / F.sqrt(length - 1)),
            serial=2 * _normal_tail(F.abs(covariance) / F.sqrt(length - 1)),
        )

    return let(
        F.transform(F.split(token, ""), lambda symbol: F.instr(alphabet, symbol)), tests
    )


def combine_p_values(p_values: Column) -> Column:
    """One p-value for the `battery`, by Bonferroni's rule, which allows for the tests' dependence."""
    return let(
        p_values,
        lambda p: F.least(
            4 * F.least(p.symbols, p.classes, p.runs, p.serial), F.lit(1.0)
        ),
    )


def drop_structured_tokens(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """The rows, with `token_hash`, `length` and `p_value`, whose token may be random. `tested` is read twice.

    Tokens are dismissed as structured by the Benjamini-Hochberg procedure over all distinct tokens,
    so that about `false_discovery_rate` of the dismissed ones at most are random after all. The
    tests gain power with length, so each doubling of the length has a threshold of its own.
    """
    band = F.floor(F.log2("length"))
    level = F.floor(
        -_STEPS_PER_HALVING * F.log2(F.greatest("p_value", F.lit(_SMALLEST_P)))
    )
    levelled = tested.withColumns({"band": band, "level": level})
    counts = levelled.groupBy("band", "level").agg(
        F.count_distinct("token_hash").alias("tokens")
    )
    in_band = Window.partitionBy("band")
    share = F.sum("tokens").over(in_band.orderBy(F.desc("level"))) / F.sum(
        "tokens"
    ).over(in_band)
    thresholds = (
        counts.withColumn("allowed", false_discovery_rate * share)
        .filter(
            F.pow(F.lit(2), -F.col("level") / _STEPS_PER_HALVING) <= F.col("allowed")
        )
        .groupBy("band")
        .agg(*alias_columns(threshold=F.min("level")))
    )
    # There are at most 31 bands.
    judged = levelled.join(F.broadcast(thresholds), "band", "left")
    return judged.filter(
        F.isnull("threshold") | (F.col("level") < F.col("threshold"))
    ).select(*tested.columns)


def _sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _class_test(token: Column, alphabet: Column) -> Column:
    """Chi-squared over pooled symbols, which keeps its power where a token is shorter than its alphabet."""

    def tail(terms: Column) -> Column:
        return _chi_squared_tail(_sum(terms) - F.length(token), F.size(terms) - 1)

    def term(pattern: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return F.try_divide(F.pow(F.regexp_count(token, pattern), 2), expected)

    return let(
        F.array_compact(
            F.array(*[term(F.lit(pattern)) for pattern in _CHARACTER_CLASSES])
        ),
        tail,
    )


def _uniformity_tail(statistic: Column, size: Column, length: Column) -> Column:
    """With few draws per symbol the tail is longer than chi-squared, so three exact moments are matched."""
    variance = 2 * (size - 1) * (length - 1) / length
    scale = (size + 2 * length - 6) / (2 * length)
    degrees = variance / (2 * scale * scale)
    return _chi_squared_tail(degrees + (statistic - size + 1) / scale, degrees)


def _chi_squared_tail(statistic: Column, degrees: Column) -> Column:
    """By Wilson and Hilferty's cube-root transformation."""
    variance = 2 / (9 * degrees)
    return _normal_tail((F.cbrt(statistic / degrees) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """By Börjesson and Sundberg's approximation, within 0.3% however far out."""

    def tail(z: Column) -> Column:
        beyond = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, beyond).otherwise(1 - beyond)

    return let(z, tail)
