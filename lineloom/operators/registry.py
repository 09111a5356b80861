"""Persistent job and dataset registries, updated incrementally from batches of events.

Each facet is stored as a struct of its source event's time and ID followed by the facet JSON.
Merging takes the maximum struct, so batches may overlap, be replayed or arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns
from lineloom.functions.documents import document, with_parsed_json
from lineloom.operators.events import (
    DATASET_KEY,
    ENTRY_ORDER,
    EVENT_ORDER,
    JOB,
    explode_dataset_entries,
)
from lineloom.operators.facet_specs import FILE_FORMATS, STORAGE_LAYERS, get_facet_spec
from lineloom.session import stage
from lineloom.sinks.keyed_table import KeyedTable

JOB_FACETS = ("documentation", "sql", "sourceCodeLocation", "sourceCode")
DATASET_FACETS = ("dataSource", "documentation", "version", "storage", "tableProvider")


def merge_jobs(events: DataFrame, path: str) -> DataFrame:
    """Merge a batch of events into the job registry at `path`, and return the registry."""
    updates = events.select(
        *JOB, *_build_registry_columns("job_facets", JOB_FACETS, EVENT_ORDER)
    )

    def get_facet_columns(facet: str, *field_names: str) -> list[Column]:
        return get_facet_spec("job", facet).columns(
            document(f"{facet}_facet"), *field_names
        )

    return _upsert_registry(updates, path, JOB, JOB_FACETS).select(
        *JOB,
        "first_seen",
        "last_seen",
        *get_facet_columns("documentation"),
        *get_facet_columns("sql"),
        *get_facet_columns("sourceCodeLocation", "source_url", "source_version"),
        *get_facet_columns("sourceCode"),
    )


def merge_datasets(events: DataFrame, path: str) -> DataFrame:
    """Merge a batch of events into the dataset registry at `path`, and return the registry."""
    entries = explode_dataset_entries(events, facets=True)
    updates = entries.select(
        *DATASET_KEY, *_build_registry_columns("facets", DATASET_FACETS, ENTRY_ORDER)
    )

    def get_facet_field(facet: str, name: str) -> Column:
        return (
            get_facet_spec("dataset", facet)
            .fields[name]
            .value(document(f"{facet}_facet"))
        )

    storage_layer, file_format = (
        F.when(F.isnull("storage"), get_facet_field("tableProvider", name)).otherwise(
            get_facet_field("storage", name)
        )
        for name in ("storage_layer", "file_format")
    )
    is_unusual_storage = ~storage_layer.isin(*STORAGE_LAYERS) | ~file_format.isin(
        *FILE_FORMATS
    )
    return _upsert_registry(updates, path, DATASET_KEY, DATASET_FACETS).select(
        *DATASET_KEY,
        "first_seen",
        "last_seen",
        *alias_columns(
            source_uri=get_facet_field("dataSource", "source_uri"),
            description=get_facet_field("documentation", "description"),
            dataset_version=get_facet_field("version", "dataset_version"),
            storage_layer=storage_layer,
            file_format=file_format,
            unusual_storage=F.coalesce(is_unusual_storage, F.lit(False)),
        ),
    )


def _build_registry_columns(
    facet_map: str, facets: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build the registry columns for a single event."""
    raw_facets = {name: F.col(facet_map)[name] for name in facets}
    versioned_facets = {
        name: F.when(
            facet_json.isNotNull(), F.struct(*order_by, facet_json.alias("text"))
        )
        for name, facet_json in raw_facets.items()
    }
    return alias_columns(
        first_seen="event_time", last_seen="event_time", **versioned_facets
    )


def _upsert_registry(
    updates: DataFrame, path: str, keys: Sequence[str], facets: Sequence[str]
) -> DataFrame:
    """Upsert the entities in a batch and return the stored rows with parsed facets."""

    def merge_by_key(df: DataFrame) -> DataFrame:
        latest_values = {name: F.max(name) for name in ("last_seen", *facets)}
        return df.groupBy(*keys).agg(
            *alias_columns(first_seen=F.min("first_seen"), **latest_values)
        )

    batch = merge_by_key(updates)
    table = KeyedTable(batch.sparkSession, path, batch.schema, keys)
    if table.last_commit() is not None:
        batch = stage(batch)
        batch = merge_by_key(
            table.read()
            .join(batch.select(*keys), list(keys), "semi")
            .unionByName(batch)
        )
    table.upsert(batch)
    return with_parsed_json(
        table.read(), **{f"{name}_facet": F.col(name)["text"] for name in facets}
    )
