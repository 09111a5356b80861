"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity c have a squared distance of 2 - 2c. When they are split into
blocks, at least one block contributes no more than its proportional share of that distance. A
rotation first spreads the variance evenly across the blocks. Each block is then range-joined on a
grid: a vector is assigned to one home cell and replicated to the higher-numbered cells within the
distance threshold. Candidates are verified by cosine similarity, and a pair is counted only in the
first block that matches it, so pairs never need to be shuffled.

Rotated coordinates are integers, which every task computes and compares without rounding error;
tasks therefore agree on which block owns a pair.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.columns import finite, alias_columns
from lineloom.llm.batches import concat_ranges
from lineloom.llm.components import connected_components, union_sets
from lineloom.llm.joins import (
    TILE_COLUMNS,
    broadcast_if_small,
    assign_tiles,
    merge_duplicate_keys,
)
from lineloom.operators.skew import skew_aware_lookup_join
from lineloom.session import stage_as_table

# Unit vectors are quantized to multiples of 1 / _SCALE; the distance threshold allows for the rounding error.
_SCALE = 1 << 15
_PROBE_BATCH_SIZE = 64
_ALL_BLOCKS = -1
_CELL_ASSIGNMENTS_TYPE = "array<struct<block:int,cell:long,at_home:boolean>>"


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    block_dims: int = 8,
    cell_values: int = 1 << 20,
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Rows of (`vec_id`, `embedding`, `label`) are linked if they have the same label and dimension and
    their cosine similarity, in double precision, is at least `min_cosine`. No such pair is missed. A row
    has no links if its label or vector is null, or the vector is empty, zero or has a null or non-finite
    element. Rows with a null id are dropped; duplicate ids keep the greatest (`label`, `embedding`).

    Identical vectors are compared once. The grid is sized per label, so that each cell's home vectors
    hold about `cell_values` elements in total, and an oversized cell is split into tiles of that size.
    A label that needs only one cell is shuffled once for all its blocks. Duplicate ids and vectors are
    detected on narrow columns, which requires reading `vectors` several times.
    """
    if not -1 <= min_cosine <= 1 or block_dims.bit_count() != 1:
        raise ValueError(
            "min_cosine must be between -1 and 1, and block_dims a power of two"
        )
    keyed = _with_content_key(vectors)
    singleton_cols = alias_columns(
        node="vec_id",
        copies=F.lit(1).cast("long"),
        label="label",
        embedding="embedding",
    )
    merge_aggs = alias_columns(
        node=F.min("node"),
        copies=F.count("*"),
        label=F.first("label"),
        embedding=F.first("embedding"),
    )
    linkable = keyed.dropna(subset="content").select("content", *singleton_cols)
    distinct = stage_as_table(
        merge_duplicate_keys(
            linkable, "content", lambda df: df.groupBy("content").agg(*merge_aggs)
        )
    )
    matches = stage_as_table(
        _pigeonhole_join(distinct, min_cosine, block_dims, cell_values)
    )
    content_lookup = (
        distinct.select("content", "node", "copies")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(matches), "node", "left")
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    link_count = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "links", F.lit(0)
    )
    return skew_aware_lookup_join(
        keyed.select("vec_id", "content"), content_lookup, ["content"], "left"
    ).select(
        "vec_id",
        *alias_columns(
            n_links=link_count,
            component_id=component_id,
            kept=F.col("vec_id") == component_id,
        )
    )


def _with_content_key(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add `content`, a hash of the label and vector that is null for unlinkable rows."""

    def keep_max_per_id(duplicates: DataFrame) -> DataFrame:
        max_row = F.max(F.struct("label", "embedding")).alias("row")
        return duplicates.groupBy("vec_id").agg(max_row).select("vec_id", "row.*")

    with_ids = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding"
    ).dropna(subset="vec_id")
    deduplicated = merge_duplicate_keys(with_ids, "vec_id", keep_max_per_id)
    # These functions support codegen, unlike lambdas. NaN sorts highest, and array_contains returns null
    # if there is no match and the array has a null element.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_null = F.array_contains(
        "embedding", F.lit(math.inf).cast("float")
    ).isNotNull()
    can_link = F.col("label").isNotNull() & has_no_null & (finite(max_abs) > 0)
    digest = F.struct(
        *alias_columns(
            high=F.xxhash64("label", "embedding"),
            low=F.xxhash64("embedding", "label", F.lit(1)),
        )
    )
    return deduplicated.withColumn("content", F.when(can_link, digest))


def _pigeonhole_join(
    distinct: DataFrame, min_cosine: float, block_dims: int, cell_values: int
) -> DataFrame:
    """Return the link count (`links`) and smallest reachable id (`parent`) of each linked `node` within each tile."""
    group_keys = ["label", "dims"]
    vectors = distinct.drop("content").withColumn("dims", F.size("embedding"))
    rows_per_cell = F.ceil(cell_values / F.col("dims"))
    grid_depth = F.greatest(
        F.ceil(F.log2(F.count("*") / rows_per_cell)), F.lit(0)
    ).alias("halvings")

    def assign_cells(embeddings: pa.Array, grid_depths: pa.Array) -> pa.Array:
        return _places(embeddings, grid_depths.to_numpy(), min_cosine, block_dims)

    grids = broadcast_if_small(
        stage_as_table(vectors.groupBy(*group_keys).agg(grid_depth))
    )
    members = skew_aware_lookup_join(vectors, grids, group_keys).select(
        *vectors.columns,
        F.inline(
            F.arrow_udf(assign_cells, _CELL_ASSIGNMENTS_TYPE)("embedding", "halvings")
        )
    )
    cell_keys = [*group_keys, "block", "cell"]
    tiles = assign_tiles(members, cell_keys, "node", rows_per_cell).groupBy(
        *cell_keys, *TILE_COLUMNS
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine, block_dims),
        "node long, parent long, links long",
    )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _rotated_blocks(
    unit_vectors: np.ndarray, min_cosine: float, block_dims: int
) -> tuple[np.ndarray, int]:
    """Apply a randomised Hadamard rotation and split the result into blocks.

    Returns the coordinates, indexed by (block, vector, axis), and the per-block squared distance threshold.
    """
    num_vectors, dims = unit_vectors.shape
    padded_dims = 1 << (dims - 1).bit_length()
    rotated = np.zeros((padded_dims, num_vectors))
    rotated[:dims] = (
        np.rint(unit_vectors * _SCALE) * np.random.default_rng(0).choice([-1, 1], dims)
    ).T
    for level in range(padded_dims.bit_length() - 1):
        halves = rotated.reshape(-1, 2, num_vectors << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    block_dims = min(block_dims, padded_dims)
    max_sq_dist = (
        block_dims
        * math.ceil(_SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(dims) + 1) ** 2
    )
    return (
        np.ascontiguousarray(
            rotated.reshape(-1, block_dims, num_vectors).transpose(0, 2, 1)
        ),
        max_sq_dist,
    )


def _places(
    embeddings: pa.Array, grid_depths: np.ndarray, min_cosine: float, block_dims: int
) -> pa.Array:
    """Return each vector's home cell, and the cells it is replicated to, in every block's grid."""
    lengths = embeddings.value_lengths().to_numpy()
    chunks = []
    for length, depth in set(zip(lengths.tolist(), grid_depths.tolist())):
        group_rows = np.flatnonzero((lengths == length) & (grid_depths == depth))
        blocks, max_sq_dist = _rotated_blocks(
            _unit_vectors(embeddings.take(group_rows)), min_cosine, block_dims
        )
        for block, points in enumerate(blocks) if depth else [(_ALL_BLOCKS, blocks[0])]:
            point_ids, cell_ids, is_home = _find_candidate_cells(
                points, max_sq_dist, depth
            )
            chunks.append(
                (
                    group_rows[point_ids],
                    np.full(len(point_ids), block, np.int32),
                    cell_ids,
                    is_home,
                )
            )
    row_indices, *fields = map(np.concatenate, zip(*chunks))
    order = np.argsort(row_indices, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["block", "cell", "at_home"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[order], np.arange(len(lengths) + 1)), assignments
    )


def _find_candidate_cells(
    points: np.ndarray, max_sq_dist: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (point index, cell id, is home) for each point's home cell and higher-numbered cells within range.

    The axes are bisected round-robin, at the quantiles of a rotated unit vector's coordinates, until
    the narrowest cells span half the search radius. A finer grid would only increase replication.
    """
    num_points, num_axes = points.shape
    depth = min(
        depth, num_axes * max(1, int(math.log2(5 * _SCALE / math.sqrt(max_sq_dist))))
    )
    point_ids, slack = np.arange(num_points), np.full(num_points, max_sq_dist + 1)
    home_cells = cell_ids = np.zeros(num_points, np.int64)
    for axis in range(min(num_axes, depth)):
        num_bins = 1 << len(range(axis, depth, num_axes))
        inner_edges = [
            round(NormalDist(0, _SCALE).inv_cdf(edge / num_bins))
            for edge in range(1, num_bins)
        ]
        edges = np.array([-np.inf, *inner_edges, np.inf])
        home_cells = home_cells * num_bins + np.searchsorted(
            inner_edges, points[:, axis], "right"
        )
        first_bins = np.searchsorted(
            inner_edges, points[point_ids, axis] - np.sqrt(slack), "left"
        )
        bin_counts = (
            np.searchsorted(
                inner_edges, points[point_ids, axis] + np.sqrt(slack), "right"
            )
            - first_bins
            + 1
        )
        point_ids, cell_ids, slack, first_bins = (
            np.repeat(column, bin_counts)
            for column in (point_ids, cell_ids, slack, first_bins)
        )
        bin_ids = first_bins + concat_ranges(bin_counts)
        coords = points[point_ids, axis]
        cell_ids = cell_ids * num_bins + bin_ids
        slack = np.maximum(
            slack
            - np.square(coords - np.clip(coords, edges[bin_ids], edges[bin_ids + 1])),
            0,
        )
    mask = cell_ids >= home_cells[point_ids]
    return point_ids[mask], cell_ids[mask], (cell_ids == home_cells[point_ids])[mask]


def _compare_tile(tile: pa.Table, min_cosine: float, block_dims: int) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    hosts, probes = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_host", "is_probe")
    )
    unit_vectors = _unit_vectors(tile["embedding"].combine_chunks())
    blocks, max_sq_dist = _rotated_blocks(unit_vectors, min_cosine, block_dims)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    tile_block = tile["block"][0].as_py()
    for block in range(len(blocks)) if tile_block == _ALL_BLOCKS else [tile_block]:
        for left, right in _neighbourhoods(blocks[block], probes, hosts, max_sq_dist):
            pair_mask = _within_distance_mask(
                blocks[block], left, right, max_sq_dist
            ) & (~is_home[left, None] | (left[:, None] < right))
            for earlier_block in blocks[:block]:
                left, right, pair_mask = _compact_pair_matrix(left, right, pair_mask)
                pair_mask &= ~_within_distance_mask(
                    earlier_block, left, right, max_sq_dist
                )
            left, right, pair_mask = _compact_pair_matrix(left, right, pair_mask)
            pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            if pair_mask.any():
                link_counts[left] += pair_mask @ copies[right]
                link_counts[right] += copies[left] @ pair_mask
                rows, columns = np.nonzero(
                    pair_mask & (roots[left, None] != roots[right])
                )
                roots = union_sets(roots, left[rows], right[columns])
    return pa.table(
        {"node": nodes, "parent": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _neighbourhoods(
    points: np.ndarray, probes: np.ndarray, hosts: np.ndarray, max_sq_dist: int
) -> Iterator[tuple]:
    """Yield small batches of probes, each with the hosts within `max_sq_dist` of its bounding box.

    Batches are formed by recursively splitting the probes in half along their widest axis.
    """
    if not len(probes) or not len(hosts):
        return
    probe_points = points[probes]
    host_points = points[hosts]
    box_min = probe_points.min(axis=0)
    box_max = probe_points.max(axis=0)
    host_points -= np.clip(host_points, box_min, box_max)
    hosts = hosts[np.einsum("ij,ij->i", host_points, host_points) <= max_sq_dist]
    if len(probes) <= _PROBE_BATCH_SIZE:
        yield probes, hosts
        return
    for half in np.array_split(
        probes[np.argsort(probe_points[:, np.argmax(box_max - box_min)])], 2
    ):
        yield from _neighbourhoods(points, half, hosts, max_sq_dist)


def _compact_pair_matrix(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the empty rows and columns of `pair_mask`, along with their entries in `left` and `right`."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return (
        left[row_mask],
        right[column_mask],
        pair_mask[row_mask].compress(column_mask, axis=1),
    )


def _within_distance_mask(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> np.ndarray:
    """Return a boolean matrix of the (`left`, `right`) pairs whose squared distance is at most `max_sq_dist`."""
    left_points = points[left]
    right_points = points[right]
    distances = (-2 * left_points) @ right_points.T
    distances += np.square(right_points).sum(axis=1)
    return distances <= (max_sq_dist - np.square(left_points).sum(axis=1))[:, None]
