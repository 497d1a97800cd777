"""Test the forest's similarity edges and connected components against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starshelf.llm.embeddings import Forest, cluster_embeddings
from starshelf.sources.tables import create_local_df
from tests.llm.corpus import collect_by_id, min_node_by_component


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_at_cosine(rng, points, cosine):
    """For each unit vector, sample another with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(points.shape)
    orthogonal = normalize_rows(
        noise - (noise * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors, ids=None):
    rows = zip(range(len(vectors)) if ids is None else ids, vectors)
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def test_edges_and_components_match_brute_force_when_cluster_exceeds_leaf_size(spark):
    rng = np.random.default_rng(0)
    points = normalize_rows(rng.standard_normal((400, 32)))
    neighbors = sample_at_cosine(rng, points[:100], 0.93)
    dense_cluster = sample_at_cosine(rng, points[[0] * 300], 0.955)
    vectors = np.vstack(
        [
            points,
            neighbors,
            sample_at_cosine(rng, neighbors[:50], 0.93),
            dense_cluster,
            points[[1] * 40],
            3 * points[:5],
        ]
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9

    rows = collect_by_id(
        cluster_embeddings(
            table(spark, vectors.tolist()), recall=1 - 1e-7, leaf_rows=60
        ),
        "id",
    )
    assert [rows[vec_id].n_links for vec_id in range(len(vectors))] == (
        adjacency.sum(axis=1) - 1
    ).tolist()
    expected = min_node_by_component(range(len(vectors)), lambda a, b: adjacency[a, b])
    assert {vec_id: row.component_id for vec_id, row in rows.items()} == expected


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.standard_normal((6000, 64)))
    vectors = np.vstack(
        [
            points,
            sample_at_cosine(rng, points[:3000], 0.9 + 1e-9),
            sample_at_cosine(rng, points[3000:], 0.9 - 1e-9),
        ]
    )
    rows = collect_by_id(cluster_embeddings(table(spark, vectors.tolist())), "id")
    assert sum(rows[vec_id].n_links for vec_id in range(3000)) >= 0.99 * 3000
    assert not any(rows[vec_id].n_links for vec_id in range(3000, 6000))


@pytest.mark.parametrize("n_vectors", [10**6, 10**9])
def test_forest_meets_target_recall_for_large_tables(n_vectors):
    rng = np.random.default_rng(2)
    points = normalize_rows(rng.standard_normal((1000, 64)))
    forest = Forest.sized_for(n_vectors, threshold=0.9, recall=0.95, leaf_rows=2048)
    left_leaves, right_leaves = (
        forest.leaves(pa.array(vectors.tolist())).to_pylist()
        for vectors in (points, sample_at_cosine(rng, points, 0.9))
    )
    assert (
        sum(
            not set(left).isdisjoint(right)
            for left, right in zip(left_leaves, right_leaves)
        )
        >= 930
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_waves_cover_each_leaf_once_with_bounded_replication(n_vectors):
    vectors = pa.array(np.random.default_rng(3).standard_normal((500, 64)).tolist())
    forest = Forest.sized_for(n_vectors, threshold=0.9, recall=0.995, leaf_rows=2048)
    leaves_by_wave = [
        forest.leaves(vectors, wave).to_pylist() for wave in forest.waves(max_copies=4)
    ]
    assert [sorted(sum(leaf_lists, [])) for leaf_lists in zip(*leaves_by_wave)] == list(
        map(sorted, forest.leaves(vectors).to_pylist())
    )
    assert max(sum(map(len, wave_leaves)) for wave_leaves in leaves_by_wave) < 5 * len(
        vectors
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
        [1.0, 1.0],
    ]
    embeddings = table(
        spark, invalid_vectors + valid_vectors, [*range(12), 20, 21, 22, 23, 23, None]
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(["id", "vector", "digest", "n_links"], lit("mine"))
    )
    expected = [(vec_id, 0, vec_id) for vec_id in range(12)] + [
        (20, 1, 20),
        (21, 1, 20),
        (22, 0, 22),
        (23, 1, 23),
        (23, 1, 23),
    ]
    assert cluster_embeddings(embeddings).orderBy("id").collect() == [
        (None, 0, None),
        *expected,
    ]
    assert cluster_embeddings(embeddings.limit(0)).collect() == []
