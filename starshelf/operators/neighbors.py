"""Nearest-neighbour search by cosine similarity.

Queries and candidates are DataFrames with a unique ``id`` and a non-zero ``vector``. The result has each
query's ``id`` and its ``matches``, an array of ``(similarity, id)`` in descending order. The cross join is
never materialized: each task multiplies a bounded tile of queries and candidates and keeps the top k.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from starshelf.operators.kernels import (
    PivotIndex,
    broadcast,
    nearest_cells,
    search_tile,
    to_normalized_matrix,
)
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df

# Soft limit on rows per task, applied separately to queries and candidates.
TILE_ROWS = 20_000
# Average number of candidates per cell for sufficiently large inputs.
CELL_ROWS = 512
# Caps the number of pivots and cell counts, the only data collected or broadcast. Past this cap, cells get larger.
MAX_CELLS = 2**20
DEFAULT_PROBES = 8


def exact_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find the exact ``k`` nearest candidates. Costs O(queries * candidates), so use on vocabulary-sized inputs."""
    single_cell_dfs = [df.withColumn("cell", lit(0)) for df in (queries, candidates)]
    return _search_cells(
        *single_cell_dfs, {0: queries.count()}, {0: candidates.count()}, k, tile_rows
    )


def approximate_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    probes: int = DEFAULT_PROBES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest candidates (or all, if fewer) using an inverted file (IVF) index.

    One in ``CELL_ROWS`` candidates is sampled as a pivot, so the cost per query barely grows with the table.
    Random pivots follow the data's density, which keeps cell sizes balanced. Each candidate is assigned to
    the cell of its nearest pivot, and each query searches the ``probes`` nearest cells, or more if those
    contain too few candidates.
    """
    total = candidates.count()
    n_cells = min(MAX_CELLS, max(math.isqrt(total), total // CELL_ROWS))
    if n_cells <= probes:
        return exact_neighbors(queries, candidates, k, tile_rows)
    # Sample first, or every partition would send a full set of pivots to the single task that applies the limit.
    sampled = candidates.sample(min(1.0, 4 * n_cells / total), seed=0)
    pivots = to_normalized_matrix(
        sampled.orderBy(xxhash64("id")).limit(n_cells).toArrow()["vector"]
    )

    assigned_candidates, candidate_counts = _assign_to_cells(
        candidates, pivots, np.ones(len(pivots)), probes=1, k=1
    )
    cell_sizes = np.array(
        [candidate_counts.get(cell, 0) for cell in range(len(pivots))]
    )
    assigned_queries, query_counts = _assign_to_cells(
        queries, pivots, cell_sizes, probes, k
    )
    return _search_cells(
        assigned_queries,
        assigned_candidates,
        query_counts,
        candidate_counts,
        k,
        tile_rows,
    )


def _assign_to_cells(
    points: DataFrame, pivots: np.ndarray, cell_sizes: np.ndarray, probes: int, k: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign points to their nearest non-empty cells. Return one row per assignment and the count per ``cell``."""
    non_empty = np.flatnonzero(cell_sizes)
    broadcast_index = broadcast(
        points.sparkSession, (PivotIndex(pivots[non_empty], non_empty), cell_sizes)
    )

    @arrow_udf("array<int>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        return nearest_cells(vectors, *broadcast_index.value, probes, k)

    materialized = materialize(
        points.select("id", "vector", find_cells("vector").alias("cells"))
    )
    assigned = materialized.select("id", "vector", explode("cells").alias("cell"))
    return assigned, dict(assigned.groupBy("cell").count().collect())


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    query_counts: Mapping[int, int],
    candidate_counts: Mapping[int, int],
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Search each cell and merge the top ``k`` matches. Oversized cells are split into tiles, not truncated."""
    grid_shapes = [
        (cell, n // tile_rows + 1, candidate_counts[cell] // tile_rows + 1)
        for cell, n in query_counts.items()
    ]
    grid_df = F.broadcast(
        create_local_df(
            queries.sparkSession, grid_shapes, "cell int, rows int, columns int"
        )
    )

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(F.hash("id"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(
        points: DataFrame, tile_row: Column, tile_column: Column
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides of the cogroup come from the same DataFrame.
        tiled = points.join(grid_df, "cell").select(
            col("cell").alias("cell"),
            tile_row.alias("row"),
            tile_column.alias("column"),
            col("id").alias("id"),
            col("vector").cast("array<float>").alias("vector"),
        )
        return tiled.groupBy("cell", "row", "column")

    query_id_type, match_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, candidates)
    )
    tile_matches = (
        group_by_tile(queries, hash_to_bucket("rows"), explode_buckets("columns"))
        .cogroup(
            group_by_tile(
                candidates, explode_buckets("rows"), hash_to_bucket("columns")
            )
        )
        .applyInArrow(
            lambda query_tile, candidate_tile: search_tile(
                query_tile, candidate_tile, k
            ),
            f"id {query_id_type}, matches array<struct<similarity: double, id: {match_id_type}>>",
        )
    )
    sorted_matches = sort_array(flatten(collect_list("matches")), asc=False)
    return tile_matches.groupBy("id").agg(
        F.slice(sorted_matches, 1, k).alias("matches")
    )
