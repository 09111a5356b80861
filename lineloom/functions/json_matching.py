"""Recursive comparison of JSON documents, which built-in functions cannot express.

The UDF compares one pair at a time within an Arrow batch; Spark does all pairing and grouping.
"""

import json
import re
import sys
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lineloom.functions.times import ISO_DATE_TIME

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholders that an expected document can use instead of a literal value.
ANY_VALUE = "{{ any(result) }}"
ANY_DATE_TIME = "{{ is_datetime(result) }}"

_DIFFERENCES_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "expected": pa.string(), "actual": pa.string()})
)


def differences(
    expected: Column, actual: Column, ignored_keys: tuple[str, ...]
) -> Column:
    """Return mismatches as (path, expected, actual) structs. Extra keys in `actual` are ignored."""

    def diff_pair(expected_json, actual_json):
        if expected_json is None or actual_json is None:
            return None
        diffs = _find_differences(
            load_json(expected_json), load_json(actual_json), "$", ignored_keys
        )
        return [(_replace_lone_surrogates(path), *values) for path, *values in diffs]

    def diff_batch(expected_batch: pa.Array, actual_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(diff_pair, expected_batch.to_pylist(), actual_batch.to_pylist()),
            _DIFFERENCES_TYPE,
        )

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it in filters.
    return F.arrow_udf(
        diff_batch, from_arrow_type(_DIFFERENCES_TYPE)
    ).asNondeterministic()(expected, actual)


def load_json(text: str | None, unreadable=None):
    """Parse strict JSON, returning `unreadable` if parsing fails."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError, RecursionError):
        return unreadable


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with `?`. JSON escapes can represent them, but UTF-8 cannot."""
    return text.encode(errors="replace").decode()


def _get_name(element):
    return element.get("name") if isinstance(element, dict) else None


def _is_date_time(value) -> bool:
    try:
        return bool(
            re.fullmatch(ISO_DATE_TIME, value, re.ASCII)
            and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


def _value_matches(expected, actual) -> bool:
    if expected == ANY_DATE_TIME:
        return _is_date_time(actual)
    types_compatible = isinstance(expected, bool) == isinstance(actual, bool)
    return expected == ANY_VALUE or (types_compatible and expected == actual)


def _pair_elements(expected: list, actual: list) -> Iterator[tuple[str, object, list]]:
    """Pair each expected element with the first actual element of the same name, or by index if unnamed."""
    actual_by_name = {
        json.dumps(_get_name(element)): [element] for element in reversed(actual)
    }
    for index, element in enumerate(expected):
        name = _get_name(element)
        if name is None:
            yield f"[{index}]", element, [actual[index]]
        else:
            yield f"[{name}]", element, actual_by_name.get(json.dumps(name), [])


def _find_differences(expected, actual, path: str, ignored_keys) -> Iterator[tuple]:
    if isinstance(expected, dict) and isinstance(actual, dict):
        pairs = (
            (f".{key}", member, [actual[key]] if key in actual else [])
            for key, member in expected.items()
            if key not in ignored_keys
        )
    elif (
        isinstance(expected, list)
        and isinstance(actual, list)
        and len(expected) == len(actual)
    ):
        pairs = _pair_elements(expected, actual)
    else:
        if not _value_matches(expected, actual):
            yield path, json.dumps(expected), json.dumps(actual)
        return
    for segment, expected_value, matches in pairs:
        if matches:
            yield from _find_differences(
                expected_value, matches[0], path + segment, ignored_keys
            )
        else:
            yield path + segment, json.dumps(expected_value), None
