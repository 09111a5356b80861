"""Distributed connected components over 64-bit node ids. The graph need not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import alias_columns, make_struct
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage_as_table

LINKS_IN_MEMORY = 1_000_000


def connected_components(
    edges_df: DataFrame, links_in_memory: int = LINKS_IN_MEMORY
) -> DataFrame:
    """Return (`node`, `component_id`) for each node connected to a smaller one through (`node`, `parent`) edges.

    Edges point from the larger id to the smaller. Two steps alternate until the graph is a star forest:
    pointer jumping redirects each edge to its parent's smallest parent, and union-find merges each
    node's parents. Each task runs union-find on `links_in_memory` edges at a time, which saves iterations.
    To limit skew, high-degree nodes are only used as keys in aggregations or in joins that adaptive
    query execution can split.
    """
    edges_df = _contract_links(
        edges_df.filter(F.col("node") != F.col("parent")), links_in_memory
    )
    while not _is_star_forest(edges_df):
        min_parents_df = edges_df.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("lowest")
        )
        with_grandparent_df = skew_aware_lookup_join(
            edges_df.withColumnRenamed("parent", "via"), min_parents_df, ["via"], "left"
        )
        edges_df = _contract_links(
            with_grandparent_df.withColumn("parent", F.coalesce("lowest", "via")),
            links_in_memory,
        )
    return edges_df.withColumnRenamed("parent", "component_id")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets containing `left[i]` and `right[i]`, and return the smallest index in each element's set."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_links(edges_df: DataFrame, links_in_memory: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_in_memory:
                star_edges = _build_stars(buffer)
                # Keep the last node buffered, since it may have more parents in the next batch.
                buffer = star_edges.slice(len(star_edges) - 1).to_batches()
                yield from star_edges.slice(0, len(star_edges) - 1).to_batches(10_000)
        if buffer:
            yield from _build_stars(buffer).to_batches(10_000)

    partitioned_df = edges_df.select(
        F.col("node").cast("long"), F.col("parent").cast("long")
    ).repartition("node")
    return stage_as_table(
        partitioned_df.sortWithinPartitions("node").mapInArrow(
            contract_partition, "node long, parent long"
        )
    )


def _build_stars(batches: list[pa.RecordBatch]) -> pa.Table:
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    parents = nodes[union_sets(np.arange(len(nodes)), *np.split(endpoint_indices, 2))]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = F.array(
        make_struct(id="node", is_child=F.lit(True)),
        make_struct(id="parent", is_child=F.lit(False)),
    )
    degrees_df = (
        edges_df.select(F.inline(endpoints))
        .groupBy("id")
        .agg(*alias_columns(is_child=F.max("is_child"), links=F.count("*")))
    )
    return degrees_df.filter("is_child AND links > 1").count() == 0
