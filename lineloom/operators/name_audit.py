"""Validate dataset names against the naming convention of their storage system.

Nonconforming names make one dataset appear as several, which fragments its lineage.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import all_matching_labels, alias_columns
from lineloom.functions.uris import has_scheme_prefix
from lineloom.operators.events import DATASET_KEY, explode_dataset_entries


class NamingConvention(NamedTuple):
    """Regex patterns for the part of a namespace after the scheme and for the full dataset name."""

    authority: str
    name: str


_HOST_PATTERN = "://[^:/]+"
_HOST_AND_PORT_PATTERN = rf"{_HOST_PATTERN}:\d+"
_THREE_PART_NAME_PATTERN = r"[^.]+\.[^.]+\.[^.]+"
_PATH_PATTERN = "/|.*[^/]"

# Dataset naming convention for each system, keyed by namespace scheme.
NAMING_CONVENTIONS = {
    "postgres": NamingConvention(_HOST_AND_PORT_PATTERN, _THREE_PART_NAME_PATTERN),
    "redshift": NamingConvention(_HOST_AND_PORT_PATTERN, _THREE_PART_NAME_PATTERN),
    "snowflake": NamingConvention(_HOST_PATTERN, _THREE_PART_NAME_PATTERN),
    "bigquery": NamingConvention("", _THREE_PART_NAME_PATTERN),
    "hive": NamingConvention(_HOST_AND_PORT_PATTERN, r"[^.]+\.[^.]+"),
    "kafka": NamingConvention(_HOST_AND_PORT_PATTERN, r"[\w.-]+"),
    "gs": NamingConvention(_HOST_PATTERN, _PATH_PATTERN),
    "s3": NamingConvention(_HOST_PATTERN, _PATH_PATTERN),
    "hdfs": NamingConvention(rf"{_HOST_PATTERN}(?::\d+)?", _PATH_PATTERN),
    "file": NamingConvention("", _PATH_PATTERN),
}


def find_naming_violations(namespace: Column, name: Column) -> Column:
    """Return all violations of `NAMING_CONVENTIONS` for a dataset's namespace and name."""
    scheme = F.substring_index(namespace, ":", 1)

    def matches_convention(value: Column, patterns: dict[str, str]) -> Column:
        cases = [
            F.when(scheme == system, value.rlike(rf"(?s)\A(?:{pattern})\z"))
            for system, pattern in patterns.items()
        ]
        return F.coalesce(*cases)

    return all_matching_labels(
        {
            "unknown_scheme": ~scheme.isin(*NAMING_CONVENTIONS),
            "user_in_namespace": namespace.contains("@"),
            "bad_authority": ~matches_convention(
                namespace,
                {
                    system: system + convention.authority
                    for system, convention in NAMING_CONVENTIONS.items()
                },
            ),
            "uri_as_name": has_scheme_prefix(name),
            "bad_name": ~matches_convention(
                name,
                {
                    system: convention.name
                    for system, convention in NAMING_CONVENTIONS.items()
                },
            ),
            "not_upper_case": (scheme == "snowflake") & name.rlike(r"\p{Ll}"),
        }
    )


def find_misnamed_datasets(events: DataFrame) -> DataFrame:
    """Return one row per dataset identifier, producer and `problem`, with its usage count and last-seen time."""
    usage_aggregates = {"mentions": F.count("*"), "last_seen": F.max("event_time")}
    violation = F.explode(
        find_naming_violations(F.col("namespace"), F.col("name"))
    ).alias("problem")
    name_usage = (
        explode_dataset_entries(events)
        .groupBy(*DATASET_KEY, "producer")
        .agg(*alias_columns(**usage_aggregates))
    )
    return name_usage.select(*DATASET_KEY, "producer", violation, *usage_aggregates)
