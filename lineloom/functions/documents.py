"""Typed access to semi-structured JSON documents, backed by Spark's variant type.

Each document is parsed once. Accessors return null if the value is missing, null or of another
JSON type, or if the document is malformed. An invalid value never affects other fields.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    as_column,
    bracket_depth,
    let,
    translate,
    with_computed_columns,
)
from lineloom.functions.times import parse_iso_timestamp

# Spark builds and serializes variants recursively, using up to 1 kB of the task's stack per level.
MAX_DEPTH = 1_200

# Spark's hard limits are 128 MB for a variant and 50,000 characters for an object key.
_MAX_SAFE_BYTES = 32 << 20
_MAX_NAME_CHARS = 50_000

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_DEPTH + 1),
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(_MAX_NAME_CHARS),
}

# Spark stops parsing after the first JSON value. To detect trailing content, the input is wrapped in
# an array whose second element must be this sentinel, which producers cannot predict.
_END_MARKER = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"?'


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Index by key to access nested values."""

    variant: ColumnOrName
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        quote = "'" if '"' in key else '"'
        return Json(self.variant, f"{self.path}[{quote}{key}{quote}]")

    def at(self, dotted_path: str) -> "Json":
        """Resolve a dotted path: `at("run.runId")` is equivalent to `["run"]["runId"]`."""
        key, _, rest = dotted_path.partition(".")
        return self[key].at(rest) if rest else self[key]

    def read(self, schema: str) -> Column:
        """Extract the value using the given schema. Declare numbers and booleans as `variant`."""
        return F.try_variant_get(as_column(self.variant), self.path, schema)

    @property
    def text(self) -> Column:
        """The decoded string, or the serialized JSON for a non-string value."""
        return self.read("string")

    @property
    def raw(self) -> Column:
        """The value serialized as JSON."""
        return F.to_json(self.read("variant"))

    @property
    def number(self) -> Column:
        return self.raw.try_cast("double")

    @property
    def whole(self) -> Column:
        """The value as a bigint if it is integral, with full 64-bit precision."""
        from_exponent = F.when(self.number % 1 == 0, self.number.try_cast("bigint"))
        return F.coalesce(self.raw.try_cast("bigint"), from_exponent)

    @property
    def flag(self) -> Column:
        return translate(self.raw, {"true": True, "false": False})

    @property
    def time(self) -> Column:
        return parse_iso_timestamp(self.text)

    @property
    def items(self) -> Column:
        """The elements of a JSON array, as variants."""
        return self.read("array<variant>")

    @property
    def members(self) -> Column:
        """The members of a JSON object, as a map of variants."""
        return self.read("map<string,variant>")

    @property
    def is_object(self) -> Column:
        return self.read("struct<_:string>").isNotNull()

    @property
    def is_present(self) -> Column:
        """Whether the value exists and is not null. Avoids serializing objects and arrays."""
        return (
            self.is_object
            | self.read("array<boolean>").isNotNull()
            | self.text.isNotNull()
        )


def parse(text: ColumnOrName) -> Column:
    """Parse exactly one JSON value, returning null for any other input. Access the result with `document`."""

    def extract_single_value(values: Column) -> Column:
        return F.when(Json(F.get(values, 1)).text == _END_MARKER, F.get(values, 0))

    array_json = F.concat(F.lit("["), as_column(text), F.lit(f',"{_END_MARKER}"]'))
    return let(
        F.from_json(array_json, "array<variant>", _STRICT_JSON), extract_single_value
    )


def nesting_depth(text: ColumnOrName) -> Column:
    """Return the maximum nesting depth of objects and arrays in a JSON string."""
    return bracket_depth(F.regexp_replace(text, _STRING, ""), "{[", "}]")


def may_exceed_limits(text: ColumnOrName) -> Column:
    """Check whether a string rejected by `parse` looks like an object but is too deep or too large to validate."""
    text = as_column(text)
    tokens = F.regexp_extract_all(text, F.lit(rf"{_STRING}\s*+:?|[\d.]++"), 0)
    has_long_name_or_number = F.exists(
        tokens, lambda x: (F.length(x) > _MAX_NAME_CHARS) & x.rlike(r"[:\d]\z")
    )
    over_limit = (
        (F.octet_length(text) > _MAX_SAFE_BYTES)
        | (nesting_depth(text) > MAX_DEPTH)
        | has_long_name_or_number
    )
    return text.rlike(r'\A\s*+\{\s*+"') & text.rlike(r"\}\s*+\z") & over_limit


def document(parsed: ColumnOrName) -> Json:
    """Return the root accessor for a column produced by `parse` or `with_parsed_json`."""
    return Json(parsed)


def json_root(text: ColumnOrName) -> Json:
    """Parse a JSON string and return its root accessor. Use this to extract a single value."""
    return document(parse(text))


def with_parsed_json(rows: DataFrame, **json_columns: ColumnOrName) -> DataFrame:
    """Add a parsed variant column for each JSON string column. Use this to extract multiple values."""
    return with_computed_columns(
        rows, **{name: parse(text) for name, text in json_columns.items()}
    )
