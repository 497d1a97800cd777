"""NumPy and Arrow kernels that run inside Spark tasks, each on an input whose size Spark has bounded."""

import math
import pickle
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of similarity matrix entries to hold in memory at once.
_BLOCK_CELLS = 2**20
# Number of pivot groups to probe when searching for a vector's nearest pivots.
_GROUP_PROBES = 6


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value using cloudpickle. A plain broadcast would import this module's classes on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def label_components(edges: pa.Table) -> pa.Table:
    """Return each ``node`` and the ``root`` of its connected component, using hooking and pointer jumping."""
    endpoints = pa.chunked_array(
        edges["source"].chunks + edges["target"].chunks
    ).combine_chunks()
    encoded = endpoints.dictionary_encode()
    src, dst = np.split(encoded.indices.to_numpy(), 2)
    root = np.arange(len(encoded.dictionary))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": encoded.dictionary, "root": encoded.dictionary.take(root)})


class WordVectorLookup:
    """Lookup table of word vectors, stored in the single precision they were trained in."""

    def __init__(self, words: pa.ChunkedArray, vectors: pa.ChunkedArray, size: int):
        self._words = pd.Index(words.to_numpy(), dtype=object)
        # Out-of-vocabulary words get index -1, which selects the trailing column of zeros.
        self._weights = np.pad(
            vectors.combine_chunks().flatten().to_numpy().reshape(-1, size).T,
            ((0, 0), (0, 1)),
        )

    def average(self, documents: pa.ListArray) -> list[pa.Array]:
        """Return the word count, in-vocabulary count and mean vector (null if empty) of each tokenized document."""
        word_ids = self._words.get_indexer(
            documents.flatten().to_numpy(zero_copy_only=False)
        )
        n_words = documents.value_lengths().fill_null(0).to_numpy()
        doc_ids = np.repeat(np.arange(len(documents)), n_words)
        sums = np.column_stack(
            [
                np.bincount(doc_ids, weights[word_ids], len(documents))
                for weights in self._weights
            ]
        )
        offsets = np.arange(len(documents) + 1, dtype=np.int32) * len(self._weights)
        values = (sums / n_words.clip(1)[:, None]).ravel()
        means = pa.ListArray.from_arrays(offsets, values, mask=pa.array(n_words == 0))
        return [
            pa.array(n_words),
            pa.array(
                np.bincount(doc_ids[word_ids >= 0], None, len(documents)), pa.int32()
            ),
            means,
        ]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a matrix with L2-normalized rows."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def most_similar(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each unit-length query's top ``k`` candidates, best first."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int32)
    scores = np.empty((len(queries), k))
    block_rows = max(1, _BLOCK_CELLS // len(candidates))
    for start in range(0, len(queries), block_rows):
        block = slice(start, start + block_rows)
        similarity = queries[block] @ candidates.T
        rows = np.arange(len(similarity))
        for rank in range(k):
            best = similarity.argmax(axis=1)
            indices[block, rank], scores[block, rank] = best, similarity[rows, best]
            similarity[rows, best] = -np.inf
    return indices, scores.clip(-1, 1)


class PivotIndex:
    """Two-level index over randomly ordered, unit-length pivots, each the centre of a numbered cell.

    Pivots are clustered using the first few as group centres, so a lookup compares a vector with
    O(sqrt(n)) pivots instead of all n.
    """

    def __init__(self, pivots: np.ndarray, cell_ids: np.ndarray):
        leaders = pivots[: math.isqrt(_GROUP_PROBES * len(pivots))]
        groups = _group_indices_by_label(most_similar(pivots, leaders, 1)[0][:, 0])
        self._leaders = leaders[list(groups)]
        self._groups = [
            (pivots[indices], cell_ids[indices]) for indices in groups.values()
        ]

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return each point's ``k`` approximate nearest cells, nearest first and padded with -1."""
        probed, _ = most_similar(points, self._leaders, max(_GROUP_PROBES, k))
        cells = np.full((probed.size, k), -1)
        scores = np.full((probed.size, k), -np.inf)
        for group, rows in _group_indices_by_label(probed.ravel()).items():
            pivots, cell_ids = self._groups[group]
            indices, top_scores = most_similar(
                points[rows // probed.shape[1]], pivots, k
            )
            cells[rows, : top_scores.shape[1]], scores[rows, : top_scores.shape[1]] = (
                cell_ids[indices],
                top_scores,
            )
        top_indices = np.argsort(-scores.reshape(len(points), -1), kind="stable")[:, :k]
        return np.take_along_axis(cells.reshape(len(points), -1), top_indices, axis=1)


def nearest_cells(
    vectors: pa.Array, index: PivotIndex, cell_sizes: np.ndarray, probes: int, k: int
) -> pa.Array:
    """Return each vector's ``probes`` nearest cells, adding more if needed to cover ``k`` points."""
    cells = index.nearest(to_normalized_matrix(vectors), max(probes, k))
    n_preceding = np.cumsum(cell_sizes[cells], axis=1) - cell_sizes[cells]
    probe_mask = (cells >= 0) & (
        (np.arange(cells.shape[1]) < probes) | (n_preceding < k)
    )
    return _to_list_array(
        pa.array(cells[probe_mask], pa.int32()), probe_mask.sum(axis=1)
    )


def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``id`` and its top ``k`` ``matches`` among the candidates."""
    if not queries.num_rows or not candidates.num_rows:
        return pa.table({})
    indices, scores = most_similar(
        to_normalized_matrix(queries["vector"]),
        to_normalized_matrix(candidates["vector"]),
        k,
    )
    match_ids = candidates["id"].combine_chunks().take(indices.ravel())
    matches = pa.StructArray.from_arrays(
        [pa.array(scores.ravel()), match_ids], ["similarity", "id"]
    )
    return pa.table(
        {
            "id": queries["id"],
            "matches": _to_list_array(matches, np.full(*indices.shape)),
        }
    )


def _group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to the indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
