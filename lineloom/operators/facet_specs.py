"""Schema definitions for known facets. Custom facets are defined the same way, with a `FacetSpec`."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import all_matching_labels
from lineloom.functions.documents import Json

FACET_SCOPES = ("run", "job", "dataset", "input", "output")

# Aliases used by some producers, mapped to the standard facet names.
FACET_ALIASES = {"parentRun": "parent", "dataQuality": "dataQualityMetrics"}

# Facet names defined by the event standard.
STANDARD_FACETS = (
    "nominalTime",
    "parent",
    "documentation",
    "sourceCodeLocation",
    "sourceCode",
    "sql",
    "schema",
    "dataSource",
    "lifecycleStateChange",
    "version",
    "storage",
    "dataQualityMetrics",
    "dataQualityAssertions",
    "outputStatistics",
)

# Values listed by the standard for lifecycle changes, storage layers and file formats.
LIFECYCLE_CHANGES = ("ALTER", "CREATE", "DROP", "OVERWRITE", "RENAME", "TRUNCATE")
STORAGE_LAYERS = ("iceberg", "delta")
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text", "xml")

_STRICT_READERS = {
    "double": "number",
    "bigint": "whole",
    "boolean": "flag",
    "timestamp": "time",
}


@dataclass(frozen=True)
class find_invalid_fields:
    """A facet field definition: its dotted path, Spark type and optional fallback path (`also`)."""

    path: str
    type: str = "string"
    required: bool = False
    also: str | None = None

    def value(self, facet: Json) -> Column:
        """Extract the field from a parsed facet, returning null if it is absent or has the wrong type."""
        reader = _STRICT_READERS.get(self.type)
        nodes = self._places(facet)
        return F.coalesce(
            *[
                getattr(node, reader) if reader else node.read(self.type)
                for node in nodes
            ]
        )

    def is_missing(self, facet: Json) -> Column:
        """Check whether the field is absent or null. A value of the wrong type does not count as missing."""
        is_nested = "<" in self.type
        return reduce(
            and_,
            [
                ~node.is_present if is_nested else node.text.isNull()
                for node in self._places(facet)
            ],
        )

    def _places(self, facet: Json) -> list[Json]:
        return [facet.at(path) for path in (self.path, self.also) if path]


@dataclass(frozen=True)
class FacetSpec:
    """A facet definition: its name, scope (`place`) and fields keyed by output column name."""

    name: str
    place: str
    fields: Mapping[str, find_invalid_fields]

    def __post_init__(self) -> None:
        if self.place not in FACET_SCOPES:
            raise ValueError(f"place must be one of {FACET_SCOPES}, not {self.place!r}")

    def columns(self, facet: Json, *column_names: str) -> list[Column]:
        """Return the requested typed columns of a parsed facet, or all columns if none are specified."""
        return [
            self.fields[name].value(facet).alias(name)
            for name in column_names or self.fields
        ]


def missing_fields(facet: Json, fields: Iterable[find_invalid_fields]) -> Column:
    """Return the paths of required `fields` that are missing from a parsed facet."""
    return all_matching_labels(
        {field.path: field.is_missing(facet) for field in fields if field.required}
    )


def unreadable_fields(facet: Json, fields: Iterable[find_invalid_fields]) -> Column:
    """Return the paths of required `fields` that are missing from a parsed facet or have the wrong type."""
    return all_matching_labels(
        {field.path: field.value(facet).isNull() for field in fields if field.required}
    )


def spec_from_config(config: Mapping) -> FacetSpec:
    """Build a spec from `{"name": ..., "place": ..., "fields": {column: {"path": ..., "type": ...}}}`."""
    fields = {
        column: find_invalid_fields(**field_config)
        for column, field_config in config["fields"].items()
    }
    return FacetSpec(config["name"], config["place"], fields)


def _build_spec(
    name: str, place: str, /, **fields: find_invalid_fields | str
) -> FacetSpec:
    field_specs = {
        column: find_invalid_fields(field) if isinstance(field, str) else field
        for column, field in fields.items()
    }
    return FacetSpec(name, place, field_specs)


def _required_field(
    path: str, data_type: str = "string", also: str | None = None
) -> find_invalid_fields:
    return find_invalid_fields(path, data_type, required=True, also=also)


COMMON_FIELDS = (_required_field("_producer"), _required_field("_schemaURL"))

_PARENT_FIELDS = {
    "parent_run_id": _required_field("run.runId"),
    "parent_namespace": _required_field("job.namespace"),
    "parent_job_name": _required_field("job.name"),
}
_SCHEMA_FIELDS_TYPE = "array<struct<name:string,type:string,description:string>>"
_ASSERTIONS_TYPE = "array<struct<assertion:string,expectationType:string,success:boolean,column:string>>"
_COLUMN_METRICS_TYPE = (
    "map<string,struct<nullCount:bigint,distinctCount:bigint,sum:double,count:double,"
    "min:double,max:double,quantiles:map<string,double>>>"
)
_ATTRIBUTES_TYPE = "array<struct<name:string,type:string,metadata:string>>"
_PLAN_ENTRY_TYPE = (
    f"struct<description:struct<`@class`:string>,"
    f"inputAttributes:{_ATTRIBUTES_TYPE},outputAttributes:{_ATTRIBUTES_TYPE}>"
)

KNOWN_FACETS = (
    _build_spec(
        "nominalTime",
        "run",
        nominal_start=_required_field("nominalStartTime", "timestamp"),
        nominal_end=find_invalid_fields("nominalEndTime", "timestamp"),
    ),
    _build_spec("parent", "run", **_PARENT_FIELDS),
    _build_spec("parentRun", "run", **_PARENT_FIELDS),
    _build_spec(
        "externalQuery",
        "run",
        external_query_id="externalQueryId",
        query_source="source",
    ),
    _build_spec(
        "bigQuery_job",
        "run",
        cached=find_invalid_fields("cached", "boolean"),
        billed_bytes=find_invalid_fields("billedBytes", "bigint"),
        job_properties="properties",
    ),
    _build_spec("bigQuery_error", "run", message="clientError", detail="parserError"),
    _build_spec("dbt_version", "run", build_version="version"),
    _build_spec(
        "airflow_version",
        "run",
        operator="operator",
        scheduler_version="airflowVersion",
        task_info="taskInfo",
    ),
    _build_spec(
        "airflow_runArgs",
        "run",
        external_trigger=find_invalid_fields("externalTrigger", "boolean"),
    ),
    _build_spec(
        "unknownSourceAttribute",
        "run",
        items=find_invalid_fields(
            "unknownItems", "array<struct<name:string,type:string,properties:string>>"
        ),
    ),
    _build_spec(
        "great_expectations_meta",
        "run",
        suite_name="expectation_suite_name",
        validation_time=find_invalid_fields("validation_time", "timestamp"),
    ),
    _build_spec("spark_version", "run", engine_version="spark-version"),
    _build_spec(
        "spark.logicalPlan", "run", plan=find_invalid_fields("plan", "array<string>")
    ),
    _build_spec(
        "spark_unknown",
        "run",
        plan_output=find_invalid_fields("output", _PLAN_ENTRY_TYPE),
        plan_inputs=find_invalid_fields("inputs", f"array<{_PLAN_ENTRY_TYPE}>"),
    ),
    _build_spec("spark.exception", "run", message="message", detail="stackTrace"),
    _build_spec("lineage.error", "run", message="exception"),
    _build_spec(
        "spark.output.stats",
        "run",
        output_rows=_required_field("rowCount", "bigint"),
        output_bytes=_required_field("size", "bigint"),
    ),
    _build_spec(
        "environment-properties",
        "run",
        environment_user="environment-properties.user",
        environment=find_invalid_fields("environment-properties", "map<string,string>"),
    ),
    _build_spec("documentation", "job", description=_required_field("description")),
    _build_spec("sql", "job", sql_query=_required_field("query")),
    _build_spec(
        "sourceCode",
        "job",
        language=_required_field("language"),
        source_code=_required_field("sourceCode", also="source"),
    ),
    _build_spec(
        "sourceCodeLocation",
        "job",
        source_type=_required_field("type"),
        source_url=_required_field("url"),
        repo_url="repoUrl",
        source_path="path",
        source_version="version",
        branch="branch",
        tag="tag",
    ),
    _build_spec(
        "schema", "dataset", fields=find_invalid_fields("fields", _SCHEMA_FIELDS_TYPE)
    ),
    _build_spec("dataSource", "dataset", source_name="name", source_uri="uri"),
    _build_spec("documentation", "dataset", description=_required_field("description")),
    _build_spec(
        "version", "dataset", dataset_version=_required_field("datasetVersion")
    ),
    _build_spec(
        "lifecycleStateChange",
        "dataset",
        change=_required_field("lifecycleStateChange"),
        old_namespace="previousIdentifier.namespace",
        old_name="previousIdentifier.name",
    ),
    _build_spec(
        "storage",
        "dataset",
        storage_layer=_required_field("storageLayer"),
        file_format="fileFormat",
    ),
    _build_spec(
        "tableProvider", "dataset", storage_layer="provider", file_format="format"
    ),
    _build_spec(
        "stats",
        "dataset",
        row_count=find_invalid_fields("rowCount", "bigint"),
        size_bytes=find_invalid_fields("size", "bigint"),
    ),
    _build_spec(
        "dataQualityAssertions",
        "dataset",
        assertions=_required_field("assertions", _ASSERTIONS_TYPE),
    ),
    _build_spec(
        "dataQualityMetrics",
        "input",
        row_count=find_invalid_fields("rowCount", "bigint"),
        size_bytes=find_invalid_fields("bytes", "bigint"),
        column_metrics=_required_field("columnMetrics", _COLUMN_METRICS_TYPE),
    ),
    _build_spec(
        "dataQualityAssertions",
        "input",
        assertions=_required_field("assertions", _ASSERTIONS_TYPE),
    ),
    _build_spec(
        "greatExpectations_assertions",
        "input",
        assertions=find_invalid_fields("assertions", _ASSERTIONS_TYPE),
    ),
    _build_spec(
        "outputStatistics",
        "output",
        row_count=_required_field("rowCount", "bigint"),
        size_bytes=find_invalid_fields("size", "bigint"),
    ),
)


def get_facet_spec(place: str, name: str) -> FacetSpec:
    """Look up a spec in `KNOWN_FACETS` by scope and name."""
    for spec in KNOWN_FACETS:
        if (spec.place, spec.name) == (place, name):
            return spec
    raise KeyError(f"no known {place} facet is named {name!r}")
