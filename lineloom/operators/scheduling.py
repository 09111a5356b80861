"""Strongly connected components (SCCs) and topological levels for ordering a directed graph with cycles.

Both algorithms propagate minimum values along edges until convergence. Path doubling is applied only while
the path count stays within a small multiple of the edge count, which avoids a full transitive closure.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct, union_all
from lineloom.operators.graph import with_shortcuts
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import run_concurrently, stage_as_table


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `group`) for at least every node on a cycle, given distinct (`source`, `target`) edges.

    Nodes share a group if they are mutually reachable. Each node is labeled with its minimum ancestor and
    minimum descendant in a pseudorandom order. If the two labels match, they identify its component.
    The search repeats on the remaining edges whose endpoints share both labels, as only those can be on a cycle.
    """
    components = [edges.limit(0).select(*alias_columns(node="source", group="source"))]
    while not edges.isEmpty():
        bidirectional_edges = union_all(
            edges.select(
                *alias_columns(
                    source=make_struct(way=F.lit(direction), id=src),
                    target=make_struct(way=F.lit(direction), id=dst),
                )
            )
            for direction, (src, dst) in enumerate(
                [("source", "target"), ("target", "source")]
            )
        )
        nodes = bidirectional_edges.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        initial_value = make_struct(
            cost=F.lit(0), lot=F.xxhash64("node.id"), id="node.id"
        )
        min_values = _propagate_min_values(
            nodes.withColumn("value", initial_value), bidirectional_edges, step_cost=0
        )
        labels = min_values.groupBy(F.col("node.id").alias("node")).agg(
            make_struct(low=F.min("value.id"), high=F.max("value.id")).alias("group")
        )
        is_resolved = F.col("group.low") == F.col("group.high")
        components.append(
            labels.filter(is_resolved).select("node", F.col("group.low").alias("group"))
        )
        remaining_edges = with_edge_groups(edges, labels.filter(~is_resolved)).filter(
            F.col("source_group") == F.col("target_group")
        )
        edges = stage_as_table(remaining_edges.select("source", "target"))
    return union_all(components)


def with_edge_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `source_group` and `target_group` from (`node`, `group`) rows, dropping edges with an unmatched endpoint."""
    for endpoint in ("source", "target"):
        edges = skew_aware_lookup_join(
            edges,
            groups.select(
                F.col("node").alias(endpoint), F.col("group").alias(f"{endpoint}_group")
            ),
            [endpoint],
        )
    return edges


def compute_topological_levels(edges: DataFrame) -> DataFrame:
    """Return the longest path length to each node as (`node`, `wave`). `edges` must be staged and acyclic."""
    initial_values = (
        edges.select(F.col("source").alias("node"))
        .distinct()
        .withColumn("value", make_struct(cost=F.lit(0)))
    )
    return _propagate_min_values(initial_values, edges, step_cost=-1).select(
        "node", (-F.col("value.cost")).alias("wave")
    )


def _propagate_min_values(
    values: DataFrame, edges: DataFrame, step_cost: int
) -> DataFrame:
    """Propagate `value` structs along edges, adding `step_cost` to `cost` per hop, and return each node's minimum."""
    paths = edges.select(
        *alias_columns(origin="source", node="target", hops=F.lit(step_cost))
    )
    edge_count = edges.count()
    values = values.withColumn("is_new", F.lit(True))
    can_extend = True
    while True:
        active_paths = skew_aware_lookup_join(
            paths,
            values.filter("is_new").select(
                *alias_columns(origin="node", value="value")
            ),
            ["origin"],
        )
        propagated_value = F.col("value").withField(
            "cost", F.col("value.cost") + F.col("hops")
        )
        candidates = active_paths.select(
            "node", *alias_columns(value=propagated_value, is_new=F.lit(True))
        )
        min_values = candidates.unionByName(
            values.withColumn("is_new", F.lit(False))
        ).groupBy("node")
        min_values = min_values.agg(
            F.min(F.struct("value", "is_new")).alias("best")
        ).select("node", "best.*")
        extend_paths = (
            partial(with_shortcuts, paths, edge_count) if can_extend else lambda: None
        )
        values, extended_paths = run_concurrently(
            edges.sparkSession, [partial(stage_as_table, min_values), extend_paths]
        )
        if values.filter("is_new").isEmpty():
            return values.drop("is_new")
        paths, can_extend = (
            (paths, False) if extended_paths is None else (extended_paths, True)
        )
