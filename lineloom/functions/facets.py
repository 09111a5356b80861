"""Column builders for facets, datasets and run events.

A facet is a named JSON object attached to a run, job or dataset. Facets are stored as JSON in
string maps, so unrecognized facets pass through every job unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom import __version__
from lineloom.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    make_struct,
)
from lineloom.functions.times import format_iso_timestamp

FACETS_TYPE = "map<string,string>"
INPUTS_TYPE = f"array<struct<namespace:string,name:string,facets:{FACETS_TYPE},input_facets:{FACETS_TYPE}>>"
OUTPUTS_TYPE = f"array<struct<namespace:string,name:string,facets:{FACETS_TYPE},output_facets:{FACETS_TYPE}>>"

PRODUCER = f"urn:lineloom/tree/{__version__}"
_SCHEMA_BASE_URI = "urn:lineloom/schema/1-0-0"

EVENT_TYPES = ("START", "COMPLETE", "ABORT", "FAIL", "OTHER")
END_TYPES_BY_SEVERITY = ("FAIL", "ABORT", "COMPLETE")

HEADER_COLUMNS = ("event_type", "event_time", "run_id", "job_namespace", "job_name")
METADATA_COLUMNS = ("run_facets", "job_facets", "inputs", "outputs")
EVENT_COLUMNS = (*HEADER_COLUMNS, *METADATA_COLUMNS, "producer", "schema_url")


def facet_map(facets: Mapping[str, Column] | None = None) -> Column:
    """Build a facet map from facet names and structs of their fields, omitting null structs."""
    if not facets:
        return F.create_map().cast(FACETS_TYPE)
    entries = []
    for name, fields in facets.items():
        facet = fields.withField("_producer", F.lit(PRODUCER)).withField(
            "_schemaURL", F.lit(f"{_SCHEMA_BASE_URI}/{name}.json")
        )
        entries += [F.lit(name), F.to_json(facet, {"ignoreNullFields": "true"})]
    return F.map_filter(
        F.create_map(*entries), lambda _, facet_json: facet_json.isNotNull()
    )


def merge_facets(*facet_maps: ColumnOrName) -> Column:
    """Merge facet maps; a later facet entirely replaces an earlier one with the same name."""
    return F.map_concat(
        *[F.coalesce(as_column(facets), facet_map()) for facets in facet_maps]
    )


def optional_facet(required_col: ColumnOrName, /, **fields: ColumnOrName) -> Column:
    """Build a facet struct, or return null where `required_col` is null."""
    return F.when(as_column(required_col).isNotNull(), make_struct(**fields))


def parent(
    run_id: ColumnOrName, namespace: ColumnOrName, job_name: ColumnOrName
) -> Column:
    """Build the facet that identifies the parent run."""
    return optional_facet(
        run_id,
        run=make_struct(runId=run_id),
        job=make_struct(namespace=namespace, name=job_name),
    )


def nominal_time(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build the facet for a run's scheduled interval."""
    return optional_facet(
        start,
        nominalStartTime=format_iso_timestamp(start),
        nominalEndTime=format_iso_timestamp(end),
    )


def sql(query: ColumnOrName) -> Column:
    """Build the facet for a job's SQL query."""
    return optional_facet(query, query=query)


def schema(fields: ColumnOrName) -> Column:
    """Build a dataset's schema facet from an array of structs with a name, type and optional description."""
    return optional_facet(fields, fields=fields)


def data_source(name: ColumnOrName, uri: ColumnOrName | None = None) -> Column:
    """Build a dataset's data source facet. The URI defaults to the name."""
    return make_struct(name=name, uri=name if uri is None else uri)


def output_statistics(row_count: ColumnOrName, size: ColumnOrName) -> Column:
    """Build the facet for the number of rows and bytes that a run wrote to an output."""
    return optional_facet(row_count, rowCount=row_count, size=size)


def unknown_node(node_class: ColumnOrName, fields: Column | None = None) -> Column:
    """Describe a plan node that matches no lineage rule, including its output attributes."""
    empty = F.array().cast("array<struct<name:string,type:string>>")
    attributes = empty if fields is None else F.coalesce(fields, empty)
    return make_struct(
        description=make_struct(**{"@class": node_class}),
        inputAttributes=empty,
        outputAttributes=attributes,
    )


def dataset_entry(
    namespace: ColumnOrName,
    name: ColumnOrName,
    facets: Mapping[str, Column] | None = None,
    role_facets: Mapping[str, Column] | None = None,
) -> Column:
    """Build an entry for an event's inputs or outputs; `role_facets` describe this read or write."""
    return make_struct(
        namespace=namespace,
        name=name,
        facets=facet_map(facets),
        role_facets=facet_map(role_facets),
    )


def collect_datasets(role: ColumnOrName, entry: ColumnOrName) -> list[Column]:
    """Aggregate an event's dataset entries into `inputs` and `outputs`, sorted by namespace and name."""

    def compare_datasets(left: Column, right: Column) -> Column:
        left_key, right_key = (
            F.struct(dataset["namespace"], dataset["name"]) for dataset in (left, right)
        )
        return (
            F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
        )

    def collect_for_role(target_role: str) -> Column:
        entries = F.collect_list(
            F.when(as_column(role) == target_role, as_column(entry))
        )
        return F.array_sort(entries, compare_datasets)

    return alias_columns(
        inputs=collect_for_role("input").cast(INPUTS_TYPE),
        outputs=collect_for_role("output").cast(OUTPUTS_TYPE),
    )


def event_type_and_time(event_type: Column | str, event_time: ColumnOrName) -> Column:
    """Build the type and time struct for one event derived from a row. A string `event_type` is a literal."""
    return make_struct(event_type=F.lit(event_type), event_time=event_time)


def event_metadata(
    run_facets: ColumnOrName | None = None,
    job_facets: ColumnOrName | None = None,
    inputs: ColumnOrName | None = None,
    outputs: ColumnOrName | None = None,
) -> list[Column]:
    """Cast an event's four metadata columns to their storage types, defaulting to empty collections."""

    def cast_or_empty(
        value: ColumnOrName | None, empty: Column, data_type: str
    ) -> Column:
        empty = empty.cast(data_type)
        return (
            empty
            if value is None
            else F.coalesce(as_column(value).cast(data_type), empty)
        )

    return alias_columns(
        run_facets=cast_or_empty(run_facets, F.create_map(), FACETS_TYPE),
        job_facets=cast_or_empty(job_facets, F.create_map(), FACETS_TYPE),
        inputs=cast_or_empty(inputs, F.array(), INPUTS_TYPE),
        outputs=cast_or_empty(outputs, F.array(), OUTPUTS_TYPE),
    )


def event_columns(integration: str, **metadata: ColumnOrName) -> list[Column | str]:
    """Return the `EVENT_COLUMNS` projection for rows with `HEADER_COLUMNS`, passing `metadata` to `event_metadata`."""
    return [
        *HEADER_COLUMNS,
        *event_metadata(**metadata),
        F.lit(f"{PRODUCER}/integration/{integration}").alias("producer"),
        F.lit(f"{_SCHEMA_BASE_URI}/RunEvent.json").alias("schema_url"),
    ]
