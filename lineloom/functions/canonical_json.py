"""Serialize events as canonical JSON: keys sorted, null members dropped, and null or `{}` list elements dropped.

`to_json` can neither embed a facet's JSON string as a value nor normalize its contents. The output is
therefore built column by column with Arrow's string kernels, and only distinct facets and names pass
through Python.
"""

import json
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.json_matching import load_json

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Facets repeat across events, so each task caches up to this many canonicalized facets.
_FACET_CACHE_SIZE = 8192

_Converter = Callable[[str], str | None]


def canonical_json(document: Column) -> Column:
    """Serialize a struct of strings, arrays, structs and facet maps as single-line canonical JSON."""

    def serialize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        serialize_facet = lru_cache(_FACET_CACHE_SIZE)(_canonicalize_facet)
        for documents in batches:
            yield _serialize_values(documents, serialize_facet)

    return F.arrow_udf(serialize_batches, "string")(document)


def _serialize_values(values: pa.Array, serialize_facet: _Converter) -> pa.Array:
    """Serialize each value to JSON, returning null for values that should be omitted."""
    if pa.types.is_struct(values.type):
        fields = dict(zip(values.type.names, values.flatten()))
        members = [
            _prefix_comma(
                json.dumps(name), ":", _serialize_values(fields[name], serialize_facet)
            )
            for name in sorted(fields)
        ]
        return _wrap_in_brackets("{", _concat(*members), "}", values)
    if pa.types.is_map(values.type):
        entries = values.cast(pa.list_(values.type.field(0)))
        names, texts = entries.flatten().flatten()
        facets = pa.record_batch(
            {"owner": entries.value_parent_indices(), "name": names, "text": texts}
        )
        facets = facets.sort_by([("owner", "ascending"), ("name", "ascending")])
        names = _map_distinct(json.dumps, facets["name"])
        texts = _map_distinct(serialize_facet, facets["text"])
        return _wrap_in_brackets(
            "{", _join_per_list(_prefix_comma(names, ":", texts), entries), "}", values
        )
    if pa.types.is_list(values.type):
        elements = _serialize_values(values.flatten(), serialize_facet)
        elements = pc.if_else(pc.equal(elements, "{}"), None, elements)
        return _wrap_in_brackets(
            "[", _join_per_list(_prefix_comma(elements), values), "]", values
        )
    return _map_distinct(json.dumps, values)


def _canonicalize_facet(text: str) -> str | None:
    """Return a facet as canonical JSON; invalid JSON is encoded as a JSON string."""
    value = load_json(text, unreadable=text)
    return (
        None
        if value is None
        else json.dumps(_prune(value), sort_keys=True, separators=(",", ":"))
    )


def _prune(value):
    if isinstance(value, dict):
        return {
            key: _prune(member) for key, member in value.items() if member is not None
        }
    if isinstance(value, list):
        return [
            element
            for element in map(_prune, value)
            if element is not None and element != {}
        ]
    return value


def _map_distinct(convert: _Converter, strings: pa.Array) -> pa.Array:
    encoded = strings.dictionary_encode()
    return pa.array(
        [convert(text) for text in encoded.dictionary.to_pylist()], pa.string()
    ).take(encoded.indices)


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _prefix_comma(*parts: pa.Array | str) -> pa.Array:
    """Concatenate the parts with a leading comma, returning an empty string where any part is null."""
    return _concat(",", *parts).fill_null("")


def _join_per_list(parts: pa.Array, lists: pa.ListArray) -> pa.Array:
    """Concatenate `parts` into one string per list. `parts` must align with the flattened `lists`."""
    lengths = pa.concat_arrays(
        [pa.array([0], pa.int32()), lists.value_lengths().fill_null(0)]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(pc.cumulative_sum(lengths), parts), ""
    )


def _wrap_in_brackets(
    opening: str, body: pa.Array, closing: str, values: pa.Array
) -> pa.Array:
    return pc.if_else(
        values.is_valid(), _concat(opening, pc.ascii_ltrim(body, ","), closing), None
    )
