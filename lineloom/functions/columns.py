"""Helpers for composing column expressions and DataFrames."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def concat_ws_strict(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate strings with a separator. Unlike `concat_ws`, return null if any part is null."""
    interleaved = [
        expr for part in parts for expr in (F.lit(separator), as_column(part))
    ]
    return F.concat(*interleaved[1:])


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def size_or_zero(collection: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def translate(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), as_column(key))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if there is none."""
    labels = [F.when(condition, F.lit(label)) for label, condition in cases]
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    labels = [
        F.when(condition, label).otherwise("") for label, condition in cases.items()
    ]
    return F.array_remove(F.array(F.lit(""), *labels), "")


def non_null_array(*values: Column) -> Column:
    """Build an array of the non-null values."""
    return F.array_compact(F.array(*values))


def distinct(structs: Column) -> Column:
    """Deduplicate an array of structs, on which `array_distinct` takes quadratic time. Elements must be non-null."""
    return F.map_keys(
        F.map_from_entries(F.transform(structs, lambda x: F.struct(x, F.lit(0))))
    )


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a named struct. Unlike aliases, its field names are preserved inside lambdas."""
    pairs = [(F.lit(name), as_column(value)) for name, value in fields.items()]
    return F.named_struct(*[part for pair in pairs for part in pair])


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bracket_depth(text: ColumnOrName, opening: str, closing: str) -> Column:
    """Return the maximum nesting depth of the given brackets, ignoring unmatched closing brackets."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        level = F.when(bracket.isin(*opening), acc["level"] + 1).otherwise(
            F.greatest(acc["level"] - 1, F.lit(0))
        )
        return make_struct(level=level, deepest=F.greatest(level, acc["deepest"]))

    brackets = F.split(
        F.regexp_replace(text, f"[^{re.escape(opening + closing)}]++", ""), ""
    )
    return F.aggregate(
        brackets, make_struct(level=F.lit(0), deepest=F.lit(0)), update_depth
    )["deepest"]


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, so a
    document would be reparsed for each predicate. Generator output is not inlined.
    """
    return rows.select("*", F.inline(F.array(make_struct(**columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
