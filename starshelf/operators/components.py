"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the member of its neighbourhood with the smallest hash. That shrinks the graph by
a constant factor, even for long chains, so the number of contractions is logarithmic in the graph size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starshelf.operators import kernels
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, replace_stage

logger = logging.getLogger(__name__)

# Once the contracted graph has at most this many edges, it is processed in a single task.
MAX_TASK_EDGES = 1_000_000


def component_roots(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root``, the representative node of its connected component.

    ``edges`` has the columns ``source`` and ``target``. Direction, duplicate edges and self-loops are ignored.
    """
    edges = materialize(
        edges.select("source", "target").filter(col("source") != col("target"))
    )
    levels = []
    while True:
        parents = materialize(_select_parents(edges, seed=len(levels)))
        levels.append(parents)
        edges = replace_stage(edges, _contract_edges(edges, parents))
        n_edges = edges.count()
        logger.info("%d edges remain after contraction %d", n_edges, len(levels))
        if n_edges <= max_task_edges:
            break

    key_type = edges.schema["source"].dataType.simpleString()
    grouped_edges = edges.withColumn("piece", lit(0)).groupBy("piece")
    roots = grouped_edges.applyInArrow(
        kernels.label_components, f"node {key_type}, root {key_type}"
    )
    for parents in reversed(levels):
        parent_roots = skew_join(
            parents, roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = parent_roots.select("node", coalesce("root", "parent").alias("root"))
    return roots


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's parent: the node with the smallest hash among itself and its neighbours."""
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        when(source_hash < target_hash, col("source"))
        .otherwise(col("target"))
        .alias("offer"),
        least(source_hash, target_hash).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "hash").alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and deduplicate the edges."""
    joined_edges = edges
    for endpoint in ("source", "target"):
        joined_edges = skew_join(
            joined_edges,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            endpoint,
            keys_from=edges,
        )
    parent_cols = col("source_parent"), col("target_parent")
    crossing_edges = joined_edges.filter(parent_cols[0] != parent_cols[1])
    return crossing_edges.select(
        least(*parent_cols).alias("source"), greatest(*parent_cols).alias("target")
    ).distinct()
