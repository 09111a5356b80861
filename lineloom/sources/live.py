"""Reconcile derived events with the live events that builds and executions emit under their own run IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.sources import build_runs, commands


def remap_to_live_run_ids(
    derived_events: DataFrame, live_events: DataFrame
) -> DataFrame:
    """Replace run and parent run IDs in derived events with the ID from each run's first live event, if any."""
    derived_run_id = (
        F.when(F.isnotnull("execution_id"), commands.execution_run_id())
        .when(
            F.isnotnull("invocation_id") & F.isnotnull("unique_id"),
            build_runs.model_run_id(),
        )
        .when(F.isnotnull("invocation_id"), build_runs.wrapper_run_id())
    )
    run_id_mapping = live_events.groupBy(derived_run_id.alias("run_id")).agg(
        F.min_by("run_id", "event_id").alias("sent_id")
    )
    run_id_mapping = run_id_mapping.dropna(subset="run_id")
    with_parent = derived_events.withColumn(
        "parent_id", F.get_json_object(F.col("run_facets")["parent"], "$.run.runId")
    )
    joined = skew_aware_lookup_join(with_parent, run_id_mapping, ["run_id"], "left")
    joined = skew_aware_lookup_join(
        joined,
        run_id_mapping.toDF("parent_id", "sent_parent_id"),
        ["parent_id"],
        "left",
    )

    def remap_parent_facet(facet_name: Column, facet_json: Column) -> Column:
        return F.coalesce(
            F.when(
                facet_name == "parent",
                F.replace(facet_json, "parent_id", "sent_parent_id"),
            ),
            facet_json,
        )

    run_facets = F.transform_values("run_facets", remap_parent_facet)
    remapped = joined.withColumns(
        {"run_id": F.coalesce("sent_id", "run_id"), "run_facets": run_facets}
    )
    return remapped.select(*derived_events.columns)
