"""Tests for the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math
from collections import defaultdict

import numpy as np
import pytest

from lineloom.llm import queries
from lineloom.llm.embedding_dedup import embedding_groups
from tests.builders import make_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_expected_clusters(
    rows: list[tuple], min_cosine: float = 0.93
) -> list[tuple]:
    groups = defaultdict(list)
    degrees = {row[0]: 0 for row in rows}
    edges = []
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            groups[label, len(vector)].append(
                (vec_id, np.array(vector) / np.linalg.norm(vector))
            )
    for members in groups.values():
        ids, unit_vectors = zip(*members)
        for a, b in np.argwhere(
            np.triu(np.array(unit_vectors) @ np.array(unit_vectors).T >= min_cosine, 1)
        ):
            edges.append((ids[a], ids[b]))
            degrees[ids[a]] += 1
            degrees[ids[b]] += 1
    return [
        (node, degrees[node], root, node == root)
        for node, root in find_connected_components(degrees, edges).items()
    ]


@pytest.mark.parametrize(
    ("dims", "min_cosine", "block_dims", "cell_rows"),
    [(64, 0.93, 8, 50), (64, 0.93, 8, 1000), (21, 0.97, 2, 20)],
)
def test_counts_each_pair_exactly_once_across_grid_settings(
    spark, hot_keys, dims, min_cosine, block_dims, cell_rows
):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(30, dims))[
        np.where(np.arange(900) < 300, 0, rng.integers(0, 30, 900))
    ]
    near_threshold_scale = math.sqrt(1 / min_cosine - 1) * rng.uniform(
        0.5, 1.4, (900, 1)
    )
    vectors = centroids + rng.normal(size=centroids.shape) * near_threshold_scale
    vectors[::9] = vectors[0]
    vectors *= rng.choice([1, 1, 1, 40], (900, 1))
    rows = [
        (3 * i - 50, vector.tolist(), int(i % 7 == 0))
        for i, vector in enumerate(vectors)
    ]
    clusters_df = embedding_groups(
        make_dataframe(spark, SCHEMA, rows),
        min_cosine,
        block_dims,
        cell_values=cell_rows * dims,
    )
    assert_rows_equal(clusters_df, compute_expected_clusters(rows, min_cosine))


def test_invalid_vectors_have_no_matches(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (31, [5.0, 0.1], 1),
        (32, [-1.0, 0.0], 1),
        (40, [2.0], 1),
        (41, [3.0], 1),
    ]
    input_df = make_dataframe(spark, SCHEMA, [*rows, rows[-1], (None, [1.0, 0.0], 1)])
    assert_rows_equal(
        embedding_groups(with_conflicting_columns(input_df)),
        compute_expected_clusters(rows),
    )


def test_extreme_magnitudes_and_threshold_boundary(spark):
    def make_vector(cosine: float, norm: float) -> list[float]:
        return [cosine * norm, math.sqrt(1 - cosine**2) * norm]

    rows = [
        (1, make_vector(1, 1e-300), 1),
        (2, make_vector(0.93 + 1e-12, 1e300), 1),
        (3, make_vector(1, 1), 2),
        (4, make_vector(0.93 - 1e-12, 1), 2),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert_rows_equal(embedding_groups(make_dataframe(spark, SCHEMA, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(make_dataframe(spark, SCHEMA, [])).count() == 0


def test_query_matches_brute_force(spark, rough_dir):
    rows = read_table_rows(rough_dir, "embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(
        queries.embedding_duplicates(spark, rough_dir), compute_expected_clusters(rows)
    )
