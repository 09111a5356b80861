"""Graph traversal using iterative joins. Every traversal runs to a fixed point, even on cyclic graphs.

Each iteration is staged to shared storage, which keeps query plans short and limits recomputation
after an executor failure to the current iteration. The hops covered double each iteration where
the join size allows, so long chains take a logarithmic number of iterations. Around high-degree
nodes, longer steps would produce many duplicate pairs. Join sizes are therefore computed up front,
and rows for hot keys are distributed across many tasks.
"""

import itertools
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, union_all
from lineloom.operators.skew import (
    fan_out_join,
    get_hot_key_threshold,
    compute_join_sizes,
)
from lineloom.session import run_concurrently, stage, stage_as_table, stage_concurrently

# Merge intermediate results after this many iterations to keep query plans and size estimates small.
_PASSES_PER_MERGE = 8

# A join that builds longer steps must stay within either this growth factor or this absolute row count.
_MAX_JOIN_GROWTH = 4
_SMALL_JOIN_ROWS = 1_000_000


class _JoinSize(NamedTuple):
    steps: int
    rows: float
    rows_at_one_node: float

    def is_affordable(self, rows_at_hand: int) -> bool:
        return self.rows <= max(_SMALL_JOIN_ROWS, _MAX_JOIN_GROWTH * rows_at_hand)


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths as (`origin`, `node`, `hops`) from distinct (`source`, `target`) edges.

    A shortest path of n+1 to 2n hops is a path of exactly n hops followed by one of at most n, so the
    paths found so far are reused as the steps of the next iteration.
    """
    known = frontier = steps = stage(_edges_to_steps(edges))
    distance = stride = 1
    for iteration in itertools.count(1):
        join_size = _compute_join_size(frontier, known)
        if not join_size.rows:
            return known
        if join_size.is_affordable(join_size.steps):
            steps, stride = known, distance
        new_paths = _new_paths(frontier, steps, known, join_size)
        distance += stride
        known = known.unionByName(new_paths)
        frontier = new_paths.filter(F.col("hops") == distance)
        if iteration % _PASSES_PER_MERGE == 0:
            known, frontier, steps = map(stage_as_table, (known, frontier, steps))


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (`origin`, `node`, `hops`) for all nodes reachable from distinct (`origin`, `node`) seeds.

    Seeds start at 0 hops, and only paths from seeds are kept. The frontier holds the paths at the
    last `stride` distances, and each step spans exactly `stride` edges.
    """
    spark = edges.sparkSession
    seeds = seeds.select("origin", "node", F.lit(0).alias("hops"))
    frontier, steps = stage_concurrently(
        seeds, _drop_self_loops(_edges_to_steps(edges))
    )
    known = frontier
    edge_count = steps.count()
    distance = 0
    stride = 1
    for iteration in itertools.count(1):
        # Every iteration scans all steps, so the row budget for doubling grows with the iteration count.
        new_paths, doubled_steps = run_concurrently(
            spark,
            [
                partial(_new_paths, frontier, steps, known),
                partial(_try_double_steps, steps, iteration * edge_count),
            ],
        )
        distance += stride
        known = known.unionByName(new_paths)
        if new_paths.filter(F.col("hops") == distance).isEmpty():
            return known
        if doubled_steps is None:
            frontier = new_paths
        else:
            frontier = frontier.unionByName(new_paths)
            steps = doubled_steps
            stride = 2 * stride
        if iteration % _PASSES_PER_MERGE == 0:
            known, frontier, steps = map(stage_as_table, (known, frontier, steps))


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow `next` from every `node` to the end of its chain using pointer jumping.

    `links` must have one row per node. Returns `node`, its terminal `end`, the number of `hops` and
    an `outcome`: 'root' if the end has no `next`, 'external' if the end is not a node in `links`, or
    'cycle' (with null `end` and `hops`) if the chain never terminates.
    """
    state = stage(
        links.select(
            "node",
            F.coalesce("next", "node").alias("end"),
            F.col("next").isNotNull().cast("int").alias("hops"),
            F.when(F.col("next").isNull(), "root").alias("outcome"),
        )
    )
    is_pending = F.col("outcome").isNull()
    resolved = state.filter(~is_pending)
    pending = state.filter(is_pending)
    for iteration in itertools.count(1):
        successors = pending.unionByName(resolved).select(
            *alias_columns(end="node", _end="end", _hops="hops", _outcome="outcome")
        )
        state = stage(
            pending.join(successors, "end", "left").select(
                "node",
                F.coalesce("_end", "end").alias("end"),
                (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                F.when(F.isnull("_hops"), "external")
                .otherwise(F.col("_outcome"))
                .alias("outcome"),
            )
        )
        resolved = resolved.unionByName(state.filter(~is_pending))
        pending = state.filter(is_pending)
        newly_resolved_count, pending_count = state.agg(
            F.count_if(~is_pending), F.count_if(is_pending)
        ).first()
        # A terminating chain resolves at least one pending node per iteration, so no progress implies a cycle.
        if not newly_resolved_count or not pending_count:
            return union_all(
                [resolved, pending.select("node", F.lit("cycle").alias("outcome"))]
            )
        if iteration % _PASSES_PER_MERGE == 0:
            resolved, pending = map(stage_as_table, (resolved, pending))


def with_shortcuts(steps: DataFrame, rows_at_hand: int) -> DataFrame | None:
    """Stage `steps` plus all two-step paths, with minimum `hops` per pair; return None if the join is too large."""
    join_size = _compute_join_size(steps, steps)
    if not join_size.is_affordable(rows_at_hand):
        return None
    combined = steps.unionByName(_extend_paths(steps, steps, join_size))
    return stage_as_table(
        _drop_self_loops(combined)
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"))
    )


def _edges_to_steps(edges: DataFrame) -> DataFrame:
    return edges.select(*alias_columns(origin="source", node="target", hops=F.lit(1)))


def _drop_self_loops(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("origin") != F.col("node"))


def _rename_steps_for_join(steps: DataFrame) -> DataFrame:
    return steps.select(*alias_columns(node="origin", _next="node", _step="hops"))


def _extend_paths(
    paths: DataFrame, steps: DataFrame, at_most: _JoinSize | None
) -> DataFrame:
    """Extend `paths` by one step, keeping the minimum `hops` per (`origin`, `node`) pair."""
    if at_most and at_most.rows_at_one_node <= get_hot_key_threshold(paths):
        extended_paths = paths.join(_rename_steps_for_join(steps), "node")
    else:
        extended_paths = fan_out_join(paths, _rename_steps_for_join(steps), ["node"])
    min_hops = F.min(F.col("hops") + F.col("_step")).alias("hops")
    return extended_paths.groupBy("origin", F.col("_next").alias("node")).agg(min_hops)


def _new_paths(
    frontier: DataFrame,
    steps: DataFrame,
    known: DataFrame,
    at_most: _JoinSize | None = None,
) -> DataFrame:
    """Extend the frontier by one step and stage the pairs that are not already in `known`."""
    return stage(
        _extend_paths(frontier, steps, at_most).join(known, ["origin", "node"], "anti")
    )


def _try_double_steps(steps: DataFrame, rows_at_hand: int) -> DataFrame | None:
    """Return staged steps of twice the length, or None if the self-join is too large."""
    join_size = _compute_join_size(steps, steps)
    return (
        stage(_drop_self_loops(_extend_paths(steps, steps, join_size)))
        if join_size.is_affordable(rows_at_hand)
        else None
    )


def _compute_join_size(paths: DataFrame, steps: DataFrame) -> _JoinSize:
    totals = compute_join_sizes(paths, _rename_steps_for_join(steps), ["node"]).agg(
        F.sum("_right_rows"), F.sum("_rows"), F.max("_rows")
    )
    return _JoinSize(*[total or 0 for total in totals.first()])
