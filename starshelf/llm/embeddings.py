"""Find near-duplicate embeddings using a forest of random-projection spill trees (Liu et al., 2004).

Each tree node splits its vectors on a random hyperplane, and assigns those near the plane to both children.
Hyperplanes are derived from node IDs, so nothing is fitted, stored or broadcast. The probability that a pair shares
a leaf depends only on its cosine similarity, and the number of trees is calculated from the target recall.

Each vector is shuffled once per assigned leaf. With the defaults, the replication factor is about 25 for a million
vectors and 230 for a billion; larger leaves or a lower recall reduce it. The forest is therefore searched in passes
("waves") of a few branches each, which bounds the number of copies on disk at a time, regardless of table size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from starshelf.llm.batches import to_list_array, splitmix64_hash, with_computed_columns
from starshelf.llm.linking import (
    split_block_sides,
    group_into_blocks,
    find_oversized_groups,
    find_connected_components,
    compute_spanning_links,
)
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, release, short_lived_shuffles

SIMILARITY_THRESHOLD = 0.9
TARGET_RECALL = 0.995
LEAF_ROWS = 2048
# Half-width of the overlap region, in standard deviations of a projection. About one vector in eight falls in it.
SPILL = 0.15
# Approximate upper bound on the number of table copies shuffled per pass.
COPIES_PER_PASS = 4

_N_DIRECTIONS = 1024
_TILE_ROWS = 1024


class Branch(NamedTuple):
    """A subtree, identified by its path from the root. Each of ``turns`` is 1 (above a hyperplane) or -1 (below)."""

    tree: int
    turns: tuple[int, ...] = ()


@dataclass(frozen=True)
class Forest:
    depth: int
    n_trees: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        leaf_rows: int,
        seed: int = 0,
    ) -> "Forest":
        """Choose the depth for a mean leaf size of ``leaf_rows``, and the tree count for ``recall`` at ``threshold``."""
        normal = NormalDist()
        depth = max(
            2, math.ceil(math.log(leaf_rows / max(n_vectors, 1), normal.cdf(SPILL)))
        )
        # A pair's projections are bivariate normal, with correlation equal to its cosine similarity. A split
        # separates the pair only if they fall on opposite sides of the overlap region.
        step = 0.002
        conditional_std = math.sqrt(1 - threshold**2)
        tail_grid = np.arange(SPILL + step / 2, 6, step)
        separation_prob = (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf(-(SPILL + threshold * x) / conditional_std)
                for x in tail_grid
            )
        )
        tree_miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-12)
        return cls(depth, math.ceil(math.log(1 - recall, tree_miss_prob)), seed)

    def waves(self, max_copies: float) -> list[list[Branch]]:
        """Group branches into passes that cover every leaf once, each averaging at most ``max_copies`` per vector."""
        copies_per_tree = (2 * NormalDist().cdf(SPILL)) ** self.depth
        branch_depth = min(
            self.depth, max(0, math.ceil(math.log2(copies_per_tree / max_copies)))
        )
        branches = [
            Branch(tree, path)
            for tree in range(self.n_trees)
            for path in product((-1, 1), repeat=branch_depth)
        ]
        branches_per_pass = max(
            1, math.floor(max_copies * 2**branch_depth / copies_per_tree)
        )
        n_passes = math.ceil(len(branches) / branches_per_pass)
        return [branches[pass_index::n_passes] for pass_index in range(n_passes)]

    def leaves(
        self, vectors: pa.ListArray, branches: Sequence[Branch] = ()
    ) -> pa.ListArray:
        """Return each vector's leaf IDs within the given branches, or across all trees by default.

        Vectors of different dimensions use separate trees.
        """
        branches = branches or [Branch(tree) for tree in range(self.n_trees)]
        dimensions = vectors.value_lengths().to_numpy()
        row_index_chunks, leaf_id_chunks = [], []
        for dimension in np.unique(dimensions).tolist():
            row_indices = np.flatnonzero(dimensions == dimension)
            for local_indices, leaf_ids in self._descend(
                _normalize_rows(vectors.take(row_indices)), branches
            ):
                row_index_chunks.append(row_indices[local_indices])
                leaf_id_chunks.append(leaf_ids.view(np.int64))
        all_row_indices = np.concatenate(row_index_chunks)
        leaf_ids_by_row = np.concatenate(leaf_id_chunks)[
            np.argsort(all_row_indices, kind="stable")
        ]
        return to_list_array(
            leaf_ids_by_row, np.bincount(all_row_indices, minlength=len(vectors))
        )

    def _descend(
        self, points: np.ndarray, branches: Sequence[Branch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([self.seed, points.shape[1]])
        directions = rng.standard_normal((_N_DIRECTIONS, points.shape[1]))
        root_ids = rng.integers(2**63, size=self.n_trees, dtype=np.uint64)
        for tree, path in branches:
            row_indices = np.arange(len(points))
            node_ids = np.full(len(points), root_ids[tree])
            for side in path + (0,) * (self.depth - len(path)):
                projections = np.einsum(
                    "ij,ij->i",
                    points[row_indices],
                    directions[node_ids % _N_DIRECTIONS],
                )
                below = (projections <= SPILL) & (side <= 0)
                above = (projections >= -SPILL) & (side >= 0)
                row_indices = np.append(row_indices[below], row_indices[above])
                node_ids = splitmix64_hash(
                    np.append(node_ids[below] + 1, node_ids[above] + 2)
                )
            yield row_indices, node_ids


def cluster_embeddings(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    leaf_rows: int = LEAF_ROWS,
    seed: int = 0,
    wave_copies: float = COPIES_PER_PASS,
) -> DataFrame:
    """Return only each row's ``id``, ``n_links`` (degree) and ``component_id`` (minimum ID in its connected component).

    Two rows are linked if they share a leaf and their cosine similarity, in double precision, is at least
    ``threshold``. Pairs at the threshold are found with probability ``recall``, and more similar pairs with higher
    probability. Identical vectors, including duplicate rows, are always linked. Vectors of different dimensions are
    never linked, nor are rows with a null ID or a vector that is null, zero, or has a null or non-finite element.
    ``wave_copies`` trades disk usage against the number of passes over the vectors, and does not affect the result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    vectors_df = embeddings.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_valid = col("id").isNotNull() & _is_finite_nonzero(col("vector"))
    digest = struct(
        *[xxhash64(lit(salt), "vector").alias(f"half_{salt}") for salt in (0, 1)]
    )
    vectors_df = vectors_df.withColumn("digest", digest)
    dedup_aggs = (
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )

    with short_lived_shuffles(embeddings.sparkSession):
        nodes_df = materialize(
            vectors_df.filter(is_valid).groupBy("digest").agg(*dedup_aggs)
        )
        forest = Forest.sized_for(nodes_df.count(), threshold, recall, leaf_rows, seed)
        oversized_leaves_df = find_oversized_groups(
            _assign_to_leaves(nodes_df, forest), "leaf", 2 * leaf_rows
        )
        pass_dfs = [
            _search_leaves(nodes_df, forest, branches, oversized_leaves_df, threshold)
            for branches in forest.waves(wave_copies)
        ]
        links_df = reduce(DataFrame.union, pass_dfs)

        degrees_df = links_df.groupBy(col("source").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        joined_df = nodes_df.join(degrees_df, "node", "left").join(
            find_connected_components(links_df), "node", "left"
        )
        n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n")
        components_df = materialize(
            joined_df.select(
                "digest", n_links, coalesce("smallest", "node").alias("smallest")
            )
        )
    release(nodes_df, oversized_leaves_df, *pass_dfs)
    digests_df = materialize(
        vectors_df.select("id", when(is_valid, col("digest")).alias("digest"))
    )
    return skew_join(digests_df, components_df, "digest", "left").select(
        "id",
        coalesce("n", lit(0)).alias("n_links"),
        coalesce("smallest", "id").alias("component_id"),
    )


def _assign_to_leaves(
    nodes_df: DataFrame, forest: Forest, branches: Sequence[Branch] = ()
) -> DataFrame:
    """Explode each node into one row per assigned ``leaf``."""

    def compute_leaf_ids(vectors: pa.ListArray) -> list[pa.ListArray]:
        return [forest.leaves(vectors, branches)]

    assigned_df = with_computed_columns(
        nodes_df, [col("vector")], "leaves array<bigint>", lambda: compute_leaf_ids
    )
    return assigned_df.select(
        "node", "copies", "vector", explode("leaves").alias("leaf")
    )


def _search_leaves(
    nodes_df: DataFrame,
    forest: Forest,
    branches: list[Branch],
    oversized_leaves_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Materialize the :func:`_compare_block` output for one pass, so executor loss does not rerun earlier passes."""
    blocks = group_into_blocks(
        _assign_to_leaves(nodes_df, forest, branches),
        "leaf",
        "node",
        oversized_leaves_df,
    )
    schema = "source bigint, target bigint, n_links bigint"
    return materialize(
        blocks.applyInArrow(
            lambda block: _compare_block(block, forest, threshold), schema
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix, norms = _scale_rows(vectors)
    return matrix / norms[:, None]


def _scale_rows(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to prevent overflow without rounding."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _compare_block(block: pa.Table, forest: Forest, threshold: float) -> pa.Table:
    """Return a spanning forest of the block's similar pairs, plus self-loops that hold each node's link counts."""
    leaf_id = block["leaf"][0].as_py()
    left, right = split_block_sides(block)
    links, link_counts = [], []
    for i, j in product(
        range(0, left.num_rows, _TILE_ROWS), range(0, right.num_rows, _TILE_ROWS)
    ):
        if left is right and i > j:
            continue
        tiles = left.slice(i, _TILE_ROWS), right.slice(j, _TILE_ROWS)
        pairs = _find_similar_pairs(
            *(tile["vector"].combine_chunks() for tile in tiles), threshold
        )
        if left is right and i == j:
            pairs = pairs[:, pairs[0] < pairs[1]]
        if not pairs.size:
            continue
        pairs = pairs[:, ~_share_lower_leaf(tiles, pairs, forest, leaf_id)]
        endpoints, copy_counts = (
            np.stack(
                [tile[name].to_numpy()[indices] for tile, indices in zip(tiles, pairs)]
            )
            for name in ("node", "copies")
        )
        node_ids, inverse = np.unique(endpoints.ravel(), return_inverse=True)
        link_counts.append(
            np.stack(
                [
                    node_ids,
                    node_ids,
                    np.bincount(inverse, copy_counts[::-1].ravel()).astype(np.int64),
                ]
            )
        )
        links.append(compute_spanning_links([endpoints]))
    spanning_links = np.pad(compute_spanning_links(links), ((0, 1), (0, 0)))
    return pa.table(
        list(np.hstack([spanning_links, *link_counts])), ["source", "target", "n_links"]
    )


def _find_similar_pairs(
    left: pa.ListArray, right: pa.ListArray, threshold: float
) -> np.ndarray:
    """Return a ``(2, n)`` array of the index pairs whose cosine similarity is at least ``threshold``.

    Dividing by the norms costs more than the dot products, so only candidates that pass a lower bound are normalized.
    """
    (left_matrix, left_norms), (right_matrix, right_norms) = _scale_rows(
        left
    ), _scale_rows(right)
    dot_products = left_matrix @ right_matrix.T
    lower_bounds = threshold * (1 - 1e-12) * left_norms * right_norms.min()
    i, j = np.divmod(
        np.flatnonzero(dot_products >= lower_bounds[:, None]), len(right_matrix)
    )
    return np.stack([i, j])[
        :, dot_products[i, j] / (left_norms[i] * right_norms[j]) >= threshold
    ]


def _share_lower_leaf(
    tiles: tuple[pa.Table, pa.Table], pairs: np.ndarray, forest: Forest, leaf_id: int
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with an ID below ``leaf_id``.

    Counting each pair only in its lowest shared leaf avoids a separate deduplication step. Leaf IDs are recomputed
    for the few linked vectors, which is cheaper than shuffling them for every vector.
    """
    sides = []
    for tile, row_indices in zip(tiles, pairs):
        unique_rows, inverse = np.unique(row_indices, return_inverse=True)
        leaf_lists = forest.leaves(tile["vector"].combine_chunks().take(unique_rows))
        sides.append(
            (
                inverse,
                leaf_lists.value_parent_indices().to_numpy(),
                leaf_lists.flatten().to_numpy(),
                len(unique_rows),
            )
        )
    shared_leaf_ids = np.intersect1d(
        *(leaf_ids[leaf_ids < leaf_id] for _, _, leaf_ids, _ in sides)
    )
    memberships = []
    for _, parent_indices, leaf_ids, n_vectors in sides:
        is_shared = np.isin(leaf_ids, shared_leaf_ids)
        memberships.append(np.zeros((n_vectors, len(shared_leaf_ids)), np.float32))
        memberships[-1][
            parent_indices[is_shared],
            np.searchsorted(shared_leaf_ids, leaf_ids[is_shared]),
        ] = 1
    return (memberships[0] @ memberships[1].T)[sides[0][0], sides[1][0]] > 0
