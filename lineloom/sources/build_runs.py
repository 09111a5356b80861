"""Convert dbt builds into run events, with one run per invocation, executed model and tested model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions import facets
from lineloom.functions.columns import (
    size_or_zero,
    first_matching_label,
    concat_ws_strict,
    alias_columns,
    null_if_empty,
    non_null_array,
    make_struct,
    translate,
    union_all,
)
from lineloom.functions.ids import stable_uuid
from lineloom.sources import build_artifacts as artifacts
from lineloom.sources.build_artifacts import NODE_KEY

NAMESPACE = "dbt"

# Maps an executed model's status to the terminal event type of its run.
MODEL_END_EVENT_TYPES = {"success": "COMPLETE", "error": "FAIL"}


def wrapper_run_id() -> Column:
    """Return the id of an invocation's wrapper run."""
    return stable_uuid("build", "invocation_id")


def model_run_id() -> Column:
    """Return the id of a model's run within an invocation."""
    return stable_uuid("build-model", *NODE_KEY)


def _wrapper_job_name() -> Column:
    return F.concat(F.lit("dbt-run-"), "project_name")


def _version_facet() -> Column:
    return facets.optional_facet("tool_version", version="tool_version")


def _child_run_facets() -> Column:
    parent = facets.parent(wrapper_run_id(), F.lit(NAMESPACE), _wrapper_job_name())
    return facets.facet_map({"parent": parent, "dbt_version": _version_facet()})


def _job_name(phase: str) -> Column:
    """Return a model's job name. `build` both runs and tests a model, so its jobs get a `phase` suffix."""
    name = concat_ws_strict(
        ".",
        "node.database",
        "node.schema",
        F.regexp_replace("unique_id", r"\Amodel\.", ""),
    )
    return F.concat(
        name, F.when(F.col("command") == "build", f".build.{phase}").otherwise("")
    )


def _split_parent_id() -> Column:
    parts = F.split("parent_id", "/")
    return F.when(F.size(parts) == 3, parts)


def wrapper_events(invocations_df: DataFrame) -> DataFrame:
    """Build the wrapper run events for each row of `parse_invocations`, linked to its parent run."""
    end = F.when(
        F.col("accepted") & F.isnotnull("finished_at"),
        facets.event_type_and_time("COMPLETE", "finished_at"),
    )
    transitions = non_null_array(facets.event_type_and_time("START", "started_at"), end)
    parent_columns = ("parent_namespace", "parent_job_name", "parent_run_id")
    parent = facets.parent("parent_run_id", "parent_namespace", "parent_job_name")
    run_facets = facets.facet_map({"parent": parent, "dbt_version": _version_facet()})
    return invocations_df.select(
        "invocation_id",
        "tool_version",
        F.inline(transitions),
        *alias_columns(
            run_id=wrapper_run_id(),
            job_namespace=F.lit(NAMESPACE),
            job_name=_wrapper_job_name(),
        ),
        *[
            _split_parent_id()[index].alias(name)
            for index, name in enumerate(parent_columns)
        ],
    ).select(
        "invocation_id",
        *facets.event_columns("builds", run_facets=run_facets),
        *parent_columns,
    )


def malformed_parents(invocations_df: DataFrame) -> DataFrame:
    """Return the invocations whose `parent_id` is set but not in namespace/job/run format."""
    is_malformed = null_if_empty("parent_id").isNotNull() & _split_parent_id().isNull()
    return invocations_df.filter(is_malformed).select("invocation_id", "parent_id")


def rejected_invocations(invocations_df: DataFrame) -> DataFrame:
    """Return the invocations rejected by `parse_invocations`, with the `reason`."""
    return invocations_df.filter(~F.col("accepted")).select(
        "invocation_id", F.col("status").alias("reason")
    )


def _get_nodes_with_results(
    nodes_df: DataFrame, resource_type: str, command: str
) -> DataFrame:
    """Return the nodes of `resource_type` that have a result, from invocations of `command` or `build`."""
    is_match = F.col("command").isin(command, "build") & F.col("unique_id").startswith(
        f"{resource_type}."
    )
    return nodes_df.filter(is_match & F.isnotnull("result"))


def get_executed_models(nodes_df: DataFrame) -> DataFrame:
    """Return the model nodes that ran, successfully or not."""
    return _get_nodes_with_results(nodes_df, "model", "run").filter(
        F.isnotnull("node") & F.col("result.status").isin(*MODEL_END_EVENT_TYPES)
    )


def rejected_models(nodes_df: DataFrame) -> DataFrame:
    """Return the model results whose node or status is unknown, with the `reason`."""
    is_known_status = F.coalesce(
        F.col("result.status").isin(*MODEL_END_EVENT_TYPES, "skipped"), F.lit(False)
    )
    reason = first_matching_label(
        [("unknown_node", F.isnull("node")), ("unknown_status", ~is_known_status)]
    )
    return (
        _get_nodes_with_results(nodes_df, "model", "run")
        .select(*NODE_KEY, reason.alias("reason"))
        .dropna()
    )


def _select_parent_nodes(nodes_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the models and sources, aliasing `unique_id` to the join key `parent_id`."""
    id_matches_section = F.col("is_source") == F.col("unique_id").startswith("source.")
    parents_df = nodes_df.filter(artifacts.is_dataset() & id_matches_section)
    return parents_df.select(
        "invocation_id", F.col("unique_id").alias("parent_id"), *columns
    )


def model_edges(nodes_df: DataFrame) -> DataFrame:
    """Return one row per executed model and parent model or source, with the parent's `fields`."""
    parents_df = _select_parent_nodes(
        nodes_df,
        *alias_columns(
            input_name="dataset_name",
            in_catalog=F.isnotnull("catalog"),
            fields=artifacts.fields(),
        ),
    )
    parent_id = F.explode(F.array_distinct("parents")).alias("parent_id")
    return (
        get_executed_models(nodes_df)
        .select(
            *NODE_KEY,
            parent_id,
            "dataset_namespace",
            F.col("dataset_name").alias("output_name"),
        )
        .join(parents_df, ["invocation_id", "parent_id"])
        .select(
            *NODE_KEY,
            "parent_id",
            "dataset_namespace",
            "input_name",
            "output_name",
            "in_catalog",
            "fields",
        )
    )


def get_model_statistics(nodes_df: DataFrame) -> DataFrame:
    """Return the row count and size of each successful model that has a row count in the catalog."""
    successful_df = get_executed_models(nodes_df).filter(
        F.col("result.status") == "success"
    )
    return successful_df.select(
        *NODE_KEY, "dataset_name", *alias_columns(**artifacts.output_statistics())
    ).dropna(subset="row_count")


def _build_dataset_entry(
    name_column: str, fields: Column | str, **role_facets: Column
) -> Column:
    """Build the input or output entry for a model or source, or null if it has no fully qualified name."""
    dataset_facets = {
        "dataSource": facets.data_source("dataset_namespace"),
        "schema": facets.schema(fields),
    }
    return F.when(
        F.isnotnull(name_column),
        facets.dataset_entry(
            "dataset_namespace", name_column, dataset_facets, role_facets
        ),
    )


def _build_model_runs(nodes_df: DataFrame) -> DataFrame:
    """Build one row per executed model, with all of its event data except the inputs."""
    statistics = facets.output_statistics(*artifacts.output_statistics().values())
    start = facets.event_type_and_time("START", artifacts.execution_time("started_at"))
    end = facets.event_type_and_time(
        translate("result.status", MODEL_END_EVENT_TYPES),
        artifacts.execution_time("completed_at"),
    )
    return get_executed_models(nodes_df).select(
        *NODE_KEY,
        "dataset_namespace",
        "dataset_name",
        *alias_columns(
            run_id=model_run_id(),
            job_namespace=F.lit(NAMESPACE),
            job_name=_job_name("run"),
            run_facets=_child_run_facets(),
            job_facets=facets.facet_map({"sql": facets.sql("node.compiled_sql")}),
            output=_build_dataset_entry(
                "dataset_name", artifacts.fields(), outputStatistics=statistics
            ),
            input_count=size_or_zero(artifacts.data_parents()),
            moments=F.array(start, end),
        ),
    )


def model_events(nodes_df: DataFrame) -> DataFrame:
    """Build a START and a terminal event for each executed model. FAIL events have no output."""
    inputs_agg, _ = facets.collect_datasets(
        F.lit("input"), _build_dataset_entry("input_name", "fields")
    )
    inputs_df = model_edges(nodes_df).groupBy(*NODE_KEY).agg(inputs_agg)
    has_output = F.col("event_type") != "FAIL"
    event_columns = facets.event_columns(
        "builds",
        run_facets="run_facets",
        job_facets="job_facets",
        inputs="inputs",
        outputs=non_null_array(F.when(has_output, F.col("output"))),
    )
    output_name = F.when(has_output, F.col("dataset_name")).alias("output_name")
    return (
        _build_model_runs(nodes_df)
        .join(inputs_df, list(NODE_KEY), "left")
        .select("*", F.inline("moments"))
        .select(
            *NODE_KEY, *event_columns, "dataset_namespace", output_name, "input_count"
        )
    )


def _tested_node_id() -> Column:
    return F.try_element_at(artifacts.data_parents(), F.lit(-1))


def rejected_tests(nodes_df: DataFrame) -> DataFrame:
    """Return the test results that cannot be converted to a dataset assertion, with the `reason`."""
    reason = first_matching_label(
        [
            ("unknown_node", F.isnull("node")),
            ("no_test_metadata", F.isnull("node.test_metadata.name")),
            ("no_tested_node", _tested_node_id().isNull()),
        ]
    )
    return (
        _get_nodes_with_results(nodes_df, "test", "test")
        .select(*NODE_KEY, reason.alias("reason"))
        .dropna()
    )


def assertions(nodes_df: DataFrame, include_sources: bool = False) -> DataFrame:
    """Join each test result to the model (or, optionally, source) it tested and that node's test run."""
    tests_df = _get_nodes_with_results(nodes_df, "test", "test").select(
        "invocation_id",
        *alias_columns(
            test_id="unique_id",
            parent_id=_tested_node_id(),
            assertion="node.test_metadata.name",
            column_name="node.test_metadata.kwargs.column_name",
            success=F.col("result.status").eqNullSafe("pass"),
            tested_from=F.coalesce(
                artifacts.execution_time("started_at"), "started_at"
            ),
            tested_until=F.coalesce(
                artifacts.execution_time("completed_at"), "started_at"
            ),
        ),
    )
    parents_df = _select_parent_nodes(
        nodes_df if include_sources else nodes_df.filter(artifacts.is_model()),
        "project_name",
        "tool_version",
        "dataset_namespace",
        "dataset_name",
        *alias_columns(
            job_name=_job_name("test"), run_id=stable_uuid("build-test", *NODE_KEY)
        ),
    )
    return tests_df.dropna(subset="assertion").join(
        parents_df, ["invocation_id", "parent_id"]
    )


def build_assertion_events(assertions_df: DataFrame) -> DataFrame:
    """Build a START and a COMPLETE event for each test run, with its `assertions` as an input dataset facet."""
    assertion = make_struct(
        assertion="assertion", success="success", column="column_name"
    )
    run_columns = (
        "invocation_id",
        "project_name",
        "tool_version",
        "run_id",
        "job_name",
        "dataset_namespace",
        "dataset_name",
    )
    sorted_assertions = F.sort_array(
        F.collect_list(make_struct(test_id="test_id", assertion=assertion))
    )
    transitions = F.array(
        facets.event_type_and_time("START", F.min("tested_from")),
        facets.event_type_and_time("COMPLETE", F.max("tested_until")),
    )
    runs_df = assertions_df.groupBy(*run_columns).agg(
        *alias_columns(assertions=sorted_assertions["assertion"], moments=transitions)
    )
    entry = facets.dataset_entry(
        "dataset_namespace",
        "dataset_name",
        role_facets={"dataQualityAssertions": make_struct(assertions="assertions")},
    )
    inputs = non_null_array(F.when(F.isnotnull("dataset_name"), entry))
    return runs_df.select(
        "*", F.inline("moments"), F.lit(NAMESPACE).alias("job_namespace")
    ).select(
        "invocation_id",
        *facets.event_columns("builds", run_facets=_child_run_facets(), inputs=inputs),
    )


def build_all_events(invocations_df: DataFrame) -> DataFrame:
    """Build the wrapper, model and test events from staged `parse_invocations` output, tagged with `run_kind`."""
    nodes_df = artifacts.nodes(invocations_df)
    events_by_kind = {
        "invocation": wrapper_events(invocations_df),
        "model": model_events(nodes_df),
        "test": build_assertion_events(assertions(nodes_df)),
    }
    return union_all(
        events_df.select(
            F.lit(kind).alias("run_kind"), "invocation_id", *facets.EVENT_COLUMNS
        )
        for kind, events_df in events_by_kind.items()
    )
