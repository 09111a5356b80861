"""Expose current facet values as raw JSON tables and typed views.

Each facet update fully replaces the previous value, so the latest JSON is selected before parsing.
This parses one document per entity instead of one per event.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    let,
    alias_columns,
    make_struct,
    translate,
)
from lineloom.functions.documents import (
    Json,
    document,
    json_root,
    parse,
    with_parsed_json,
)
from lineloom.operators.events import (
    DATASET_KEY,
    ENTRY_ORDER,
    EVENT_ORDER,
    JOB,
    ROLES,
    explode_dataset_entries,
)
from lineloom.operators.facet_specs import (
    FACET_ALIASES,
    KNOWN_FACETS,
    FacetSpec,
    get_facet_spec,
    unreadable_fields,
)
from lineloom.operators.ordered import get_latest_per_key, latest_non_null

ERROR_FACETS = ("spark.exception", "lineage.error", "bigQuery_error")

# Key columns of a facet's entity: for a table covering all scopes (unused columns are ''), and per scope.
ENTITY_COLUMNS = ("entity_kind", "run_id", *DATASET_KEY)
ENTITY_KEYS = {
    "run": ("run_id",),
    "job": JOB,
    "dataset": DATASET_KEY,
    "input": ("run_id", *DATASET_KEY),
    "output": ("run_id", *DATASET_KEY),
}


class FacetView(NamedTuple):
    """Valid typed rows of a facet, and rejected rows that lack a required field, with their raw JSON."""

    rows: DataFrame
    rejected: DataFrame


def get_current_facets(events: DataFrame) -> DataFrame:
    """Return the latest JSON of each facet for every run, job, dataset, input and output."""

    def build_entity(
        kind: str, facets: ColumnOrName, **key_columns: ColumnOrName
    ) -> Column:
        defaults = {
            **dict.fromkeys(("run_id", *DATASET_KEY, "role"), F.lit("")),
            "position": F.lit(0),
        }
        return make_struct(
            entity_kind=F.lit(kind), **(defaults | key_columns), facets=facets
        )

    def build_role_entities(role: str) -> Column:
        def build_entry_entities(entry: Column, position: Column) -> Column:
            entry_key = {
                "namespace": entry["namespace"],
                "name": entry["name"],
                "role": F.lit(role),
                "position": position,
            }
            return F.array(
                build_entity("dataset", entry["facets"], **entry_key),
                build_entity(
                    role, entry[f"{role}_facets"], run_id="run_id", **entry_key
                ),
            )

        return F.coalesce(
            F.flatten(F.transform(f"{role}s", build_entry_entities)), F.array()
        )

    run_and_job_entities = F.array(
        build_entity("run", "run_facets", run_id="run_id"),
        build_entity("job", "job_facets", namespace="job_namespace", name="job_name"),
    )
    standard_name = translate("key", FACET_ALIASES)
    raw_facets = (
        events.select(
            *EVENT_ORDER,
            F.inline(F.concat(run_and_job_entities, *map(build_role_entities, ROLES))),
        )
        .dropna(subset=DATASET_KEY)
        .select("*", F.explode("facets").alias("key", "facet_json"))
        .filter(
            F.isnotnull("facet_json")
            & F.try_element_at("facets", standard_name).isNull()
        )
        .select(
            *ENTITY_COLUMNS,
            F.coalesce(standard_name, "key").alias("facet_name"),
            "facet_json",
            *ENTRY_ORDER,
        )
    )
    keys = [*ENTITY_COLUMNS, "facet_name"]
    return get_latest_per_key(raw_facets, keys, ENTRY_ORDER).select(
        *keys, "facet_json", "event_id"
    )


def get_current_facet_json(events: DataFrame, spec: FacetSpec) -> DataFrame:
    """Return the latest `facet_json` and its `event_time` per entity for a single facet."""
    if spec.place in ("run", "job"):
        entities, facets, order_by = events, F.col(f"{spec.place}_facets"), EVENT_ORDER
    elif spec.place == "dataset":
        entities, facets, order_by = (
            explode_dataset_entries(events, facets=True),
            F.col("facets"),
            ENTRY_ORDER,
        )
    else:
        entities = explode_dataset_entries(events, [spec.place], role_facets=True)
        facets, order_by = F.col("role_facets"), ENTRY_ORDER
    names = [
        spec.name,
        *[alias for alias, name in FACET_ALIASES.items() if name == spec.name],
    ]
    keys = ENTITY_KEYS[spec.place]
    raw_facets = entities.select(
        *keys,
        *order_by,
        F.coalesce(*[facets[name] for name in names]).alias("facet_json"),
    )
    return get_latest_per_key(
        raw_facets.dropna(subset="facet_json"), keys, order_by
    ).select(*keys, "event_time", "facet_json")


def _is_valid_facet(facet: Json, spec: FacetSpec) -> Column:
    return facet.is_object & (
        F.size(unreadable_fields(facet, spec.fields.values())) == 0
    )


def build_typed_view(raw_facets: DataFrame, spec: FacetSpec) -> FacetView:
    """Parse `get_current_facet_json` output into the typed columns of `spec`, separating invalid rows."""
    facet = document("facet")
    base_columns = [*ENTITY_KEYS[spec.place], "event_time"]
    parsed = with_parsed_json(raw_facets, facet="facet_json")
    invalid_fields = unreadable_fields(facet, spec.fields.values()).alias(
        "missing_fields"
    )
    return FacetView(
        parsed.filter(_is_valid_facet(facet, spec)).select(
            *base_columns, *spec.columns(facet)
        ),
        parsed.filter(~_is_valid_facet(facet, spec)).select(
            *base_columns, invalid_fields, "facet_json"
        ),
    )


def parse_typed_facets(
    current_facets: DataFrame, scope: str, specs: Iterable[FacetSpec] = KNOWN_FACETS
) -> DataFrame:
    """Parse `get_current_facets` rows in `scope` that have a spec into one struct column per spec.

    Each row populates only the column named after its `facet_name`, with non-word characters replaced
    by underscores. If the JSON is not an object, or a required field cannot be read as its type, the
    raw JSON is returned in `rejected_json` instead.
    """
    specs = [
        spec for spec in specs if spec.place == scope and spec.name not in FACET_ALIASES
    ]
    specs_by_column = {re.sub(r"\W", "_", spec.name): spec for spec in specs}

    def build_facet_struct(spec: FacetSpec, facet: Json) -> Column:
        fields = make_struct(
            **{name: field.value(facet) for name, field in spec.fields.items()}
        )
        return F.when(
            (F.col("facet_name") == spec.name) & _is_valid_facet(facet, spec), fields
        )

    def build_all_facet_structs(parsed: Column) -> Column:
        return make_struct(
            **{
                column: build_facet_struct(spec, document(parsed))
                for column, spec in specs_by_column.items()
            }
        )

    matched_facets = current_facets.filter(
        (F.col("entity_kind") == scope)
        & F.col("facet_name").isin([spec.name for spec in specs])
    )
    typed_facets = matched_facets.select(
        "*", F.inline(F.array(let(parse("facet_json"), build_all_facet_structs)))
    )
    rejected_json = F.when(
        reduce(and_, map(F.isnull, specs_by_column)), F.col("facet_json")
    ).alias("rejected_json")
    return typed_facets.select(
        *ENTITY_COLUMNS, "facet_name", "event_id", *specs_by_column, rejected_json
    )


def build_facet_view(events: DataFrame, spec: FacetSpec) -> FacetView:
    """Build a typed view of the current values of a known or custom facet."""
    return build_typed_view(get_current_facet_json(events, spec), spec)


def extract_run_facet_columns(
    events: DataFrame, columns_by_facet: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the requested columns from known run facets in a single pass, returning one row per run."""
    aliases = {name: f"facet_{index}" for index, name in enumerate(columns_by_facet)}
    raw_facets = events.groupBy("run_id").agg(
        *[
            latest_non_null(F.col("run_facets")[name], EVENT_ORDER).alias(
                f"{alias}_json"
            )
            for name, alias in aliases.items()
        ]
    )
    columns = [
        column
        for name, alias in aliases.items()
        for column in get_facet_spec("run", name).columns(
            document(alias), *columns_by_facet[name]
        )
    ]
    parsed = with_parsed_json(
        raw_facets, **{alias: f"{alias}_json" for alias in aliases.values()}
    )
    return parsed.select("run_id", *columns)


def get_latest_errors(events: DataFrame) -> DataFrame:
    """Return the latest `message` and `detail` for each run and error facet."""
    error_structs = [
        make_struct(facet_name=F.lit(name), text=F.col("run_facets")[name])
        for name in ERROR_FACETS
    ]
    raw_errors = events.select(
        "run_id", *JOB, *EVENT_ORDER, F.inline(F.array(*error_structs))
    )
    latest_errors = get_latest_per_key(
        raw_errors.dropna(subset="text"), ["run_id", "facet_name"], EVENT_ORDER
    )

    def extract_error_field(column: str) -> Column:
        specs = [get_facet_spec("run", name) for name in ERROR_FACETS]
        values = [
            F.when(
                F.col("facet_name") == spec.name,
                spec.fields[column].value(document("facet")),
            )
            for spec in specs
            if column in spec.fields
        ]
        return F.coalesce(*values).alias(column)

    return with_parsed_json(latest_errors, facet="text").select(
        "run_id",
        "facet_name",
        "event_time",
        *JOB,
        extract_error_field("message"),
        extract_error_field("detail"),
    )


def rank_unknown_sources(events: DataFrame) -> DataFrame:
    """Count affected runs and jobs for each operator or plan node whose lineage producers could not resolve."""
    facets = F.col("run_facets")
    json_columns = {
        "operators": facets["unknownSourceAttribute"],
        "plan": facets["spark_unknown"],
    }
    affected_events = events.filter(F.coalesce(*json_columns.values()).isNotNull())
    items = (
        get_facet_spec("run", "unknownSourceAttribute")
        .fields["items"]
        .value(document("operators"))
    )
    output, inputs = get_facet_spec("run", "spark_unknown").columns(document("plan"))
    names_by_kind = {
        "operator": items["name"],
        "plan_output": F.array(output["description"]["@class"]),
        "plan_input": inputs["description"]["@class"],
    }
    source_structs = [
        make_struct(kind=F.lit(kind), names=names)
        for kind, names in names_by_kind.items()
    ]
    return (
        with_parsed_json(affected_events, **json_columns)
        .select("run_id", *JOB, "event_time", F.inline(F.array(*source_structs)))
        .withColumn("source_name", F.explode(F.array_compact("names")))
        .groupBy("kind", "source_name")
        .agg(
            *alias_columns(
                runs=F.count_distinct("run_id"),
                jobs=F.count_distinct(*JOB),
                last_seen=F.max("event_time"),
            )
        )
    )


def extract_plan_nodes(events: DataFrame) -> DataFrame:
    """Return one row per node in each run's latest logical plan."""
    plans = get_current_facet_json(events, get_facet_spec("run", "spark.logicalPlan"))
    nodes = F.posexplode(json_root("facet_json")["plan"].items).alias(
        "node_pos", "node"
    )
    node = Json("node")
    return plans.select("run_id", nodes).select(
        "run_id",
        "node_pos",
        *alias_columns(
            node_class=node["class"].text,
            num_children=node["num-children"].whole.try_cast("int"),
            node_json=node.raw,
        ),
    )
