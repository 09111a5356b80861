"""Column expressions for run ids and job names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import ColumnOrName, as_column

_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# Matches the start of a word in an application or class name. Previously emitted job names depend
# on this exact pattern.
_WORD_START = (
    r"[\s\-_]?((?<=.)[A-Z](?=[a-z\s\-_])|(?<=[^A-Z])[A-Z]|((?<=[\s\-_])[a-z\d]))"
)


def is_uuid(text: ColumnOrName) -> Column:
    """Check whether a string is a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    return as_column(text).rlike(_UUID)


def stable_uuid(run_type: str, *key_columns: ColumnOrName) -> Column:
    """Generate a deterministic UUID from a run's natural key, so that reruns produce the same run id."""
    digest = F.md5(F.concat_ws("\x1f", F.lit(run_type), *key_columns))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def snake_case(text: ColumnOrName) -> Column:
    """Convert a name to snake case, e.g. `InsertIntoHiveTable` to `insert_into_hive_table`."""
    return F.lower(F.regexp_replace(text, _WORD_START, "_$1"))
