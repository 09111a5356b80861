"""Audit how producers use facets: required fields, schema versions and naming conventions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    first_matching_label,
    alias_columns,
    null_if_empty,
    make_struct,
    translate,
    with_computed_columns,
)
from lineloom.functions.documents import document, json_root, with_parsed_json
from lineloom.operators.facet_specs import (
    COMMON_FIELDS,
    KNOWN_FACETS,
    STANDARD_FACETS,
    FacetSpec,
    missing_fields,
)
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage

# Custom facets are named {prefix}_{name} to avoid name collisions between producers.
CUSTOM_FACET_NAME_PATTERN = r"\A[a-z][A-Za-z0-9]*+(?:_[a-z][A-Za-z0-9]*+)++\z"

# Schema versions follow MODEL-REVISION-ADDITION; each part maps to the compatibility impact of changing it.
SCHEMA_VERSION_PATTERN = r"/(\d+-\d+-\d+)/"
VERSION_PART_IMPACT = ("breaking", "maybe", "compatible")

# A schema URL is immutable if it is pinned to a schema version, a release or a commit hash.
PINNED_URL_PATTERN = r"/(?:\d+-\d+-\d+|v?\d+(?:\.\d+)+|[0-9a-f]{40})/"

# Expected suffix of the type name in a schema URL, by facet scope.
FACET_TYPE_SUFFIXES = {
    "run": "RunFacet",
    "job": "JobFacet",
    "dataset": "DatasetFacet",
    "input": "DatasetFacet",
    "output": "DatasetFacet",
}


def explode_facet_entries(events: DataFrame) -> DataFrame:
    """Explode all facet maps into (`event_id`, `producer`, `place`, `facet_name`, `facet_json`) rows."""
    facet_maps = [
        ("run", F.array("run_facets")),
        ("job", F.array("job_facets")),
        ("dataset", "inputs.facets"),
        ("dataset", "outputs.facets"),
        ("input", "inputs.input_facets"),
        ("output", "outputs.output_facets"),
    ]
    scoped_maps = F.array(
        *[make_struct(place=F.lit(scope), maps=column) for scope, column in facet_maps]
    )
    event_columns = ("event_id", "producer")
    return (
        events.select(*event_columns, F.inline(scoped_maps))
        .select(*event_columns, "place", F.explode("maps").alias("facets"))
        .select(
            *event_columns,
            "place",
            F.explode("facets").alias("facet_name", "facet_json")
        )
    )


def faulty_facets(
    events: DataFrame, specs: Iterable[FacetSpec] = KNOWN_FACETS
) -> DataFrame:
    """Return facet entries that lack required fields, with the field paths listed in `missing_fields`."""
    facet = document("facet")
    checks_by_name = {
        spec.name: F.when(
            F.col("facet_name") == spec.name,
            missing_fields(facet, spec.fields.values()),
        )
        for spec in specs
        if any(field.required for field in spec.fields.values())
    }
    entries = explode_facet_entries(events)
    parsed = with_parsed_json(entries, facet="facet_json")
    # Split the checks into two steps; otherwise the generated method is too large for the JVM to compile.
    validated = with_computed_columns(
        parsed, common=missing_fields(facet, COMMON_FIELDS)
    )
    validated = with_computed_columns(
        validated, own=F.coalesce(*checks_by_name.values(), F.array())
    )
    invalid_entries = validated.filter(F.size("common") + F.size("own") > 0)
    return invalid_entries.select(
        *entries.columns, F.concat("common", "own").alias("missing_fields")
    )


def count_schema_urls(events: DataFrame) -> DataFrame:
    """Count `uses` per (`place`, `facet_name`, `schema_url`) without shuffling the facet JSON."""
    schema_url = json_root("facet_json")["_schemaURL"].text.alias("schema_url")
    return (
        explode_facet_entries(events)
        .groupBy("place", "facet_name", schema_url)
        .agg(F.count("*").alias("uses"))
    )


def audit_schema_versions(events: DataFrame) -> DataFrame:
    """Count uses of each facet schema version and classify its compatibility with the latest version."""
    version = null_if_empty(F.regexp_extract("schema_url", SCHEMA_VERSION_PATTERN, 1))
    version_parts = F.transform(
        F.split("version", "-"), lambda part: part.try_cast("decimal(38,0)")
    )
    version_counts = stage(
        count_schema_urls(events)
        .groupBy("facet_name", version.alias("version"))
        .agg(F.sum("uses").alias("uses"))
        .withColumn("numbers", version_parts)
    )
    latest_versions = version_counts.groupBy("facet_name").agg(
        F.max("numbers").alias("newest")
    )
    impact_conditions = [
        (impact, F.col("numbers")[index] != F.col("newest")[index])
        for index, impact in enumerate(VERSION_PART_IMPACT)
    ]
    return skew_aware_lookup_join(
        version_counts, latest_versions, ["facet_name"]
    ).select(
        "facet_name",
        F.coalesce("version", F.lit("unknown")).alias("version"),
        "uses",
        F.when(
            F.isnotnull("numbers"), first_matching_label(impact_conditions, "current")
        ).alias("compatibility"),
    )


def audit_schema_urls(events: DataFrame) -> DataFrame:
    """Count uses of each schema URL and check that it is pinned and follows the type naming convention."""
    type_name = F.regexp_replace(
        F.substring_index("schema_url", "/", -1), r"\.json\z", ""
    )
    type_pattern = F.concat(
        F.lit(r"\A[A-Z][A-Za-z0-9]*"),
        translate("place", FACET_TYPE_SUFFIXES),
        F.lit(r"\z"),
    )
    audit_columns = alias_columns(
        type_name=type_name,
        is_pinned=F.col("schema_url").rlike(PINNED_URL_PATTERN),
        is_well_named=F.rlike(type_name, type_pattern),
    )
    url_counts = count_schema_urls(events).dropna(subset="schema_url")
    return url_counts.select(
        "place", "facet_name", "schema_url", *audit_columns, "uses"
    )


def audit_facet_names(events: DataFrame) -> DataFrame:
    """Classify facet names as standard, custom or invalid, and count their uses and producers per scope."""
    name = F.col("facet_name")
    status = first_matching_label(
        [
            ("standard", name.isin(*STANDARD_FACETS)),
            ("custom", name.rlike(CUSTOM_FACET_NAME_PATTERN)),
        ],
        "invalid",
    )
    return (
        explode_facet_entries(events)
        .groupBy("place", "facet_name")
        .agg(*alias_columns(uses=F.count("*"), producers=F.count_distinct("producer")))
        .select("place", "facet_name", status.alias("status"), "uses", "producers")
    )
