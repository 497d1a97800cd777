"""Shared helpers for the near-duplicate operators: size-bounded blocking and connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starshelf.concurrency import shuffle_partitions
from starshelf.operators.components import component_roots
from starshelf.operators.kernels import label_components
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, replace_stage


def find_oversized_groups(df: DataFrame, group_column: str, max_rows: int) -> DataFrame:
    """Materialize the groups larger than ``max_rows``, with the ``n_parts`` needed to split each to about that size."""
    oversized_df = df.groupBy(group_column).count().filter(col("count") > max_rows)
    return materialize(
        oversized_df.select(
            group_column, ceil(col("count") / max_rows).cast("int").alias("n_parts")
        )
    )


def group_into_blocks(
    df: DataFrame, group_column: str, member_column: str, oversized_df: DataFrame
) -> GroupedData:
    """Group rows into blocks so that :func:`split_block_sides` covers each pair within a group exactly once.

    Each group forms one block unless :func:`find_oversized_groups` lists it. Oversized groups are hashed into
    parts, with one block per part and per pair of parts, which spreads the work across tasks without losing pairs.
    """
    n_parts = coalesce("n_parts", lit(1))
    replicated_df = skew_join(df, oversized_df, group_column, "left").select(
        *df.columns,
        pmod(xxhash64(member_column), n_parts).cast("int").alias("part"),
        explode(sequence(lit(0), n_parts - 1)).alias("partner"),
    )
    blocks_df = replicated_df.withColumns(
        {"low_part": least("part", "partner"), "high_part": greatest("part", "partner")}
    )
    block_keys = [group_column, "low_part", "high_part"]
    # An explicit partition count stops AQE from coalescing partitions, which are small here but compute-heavy.
    return (
        blocks_df.drop("partner")
        .repartition(shuffle_partitions(df.sparkSession), *block_keys)
        .groupBy(*block_keys)
    )


def split_block_sides(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a block into the two sides to compare. For a self-comparison, both sides are the same object."""
    if block["low_part"][0] == block["high_part"][0]:
        return block, block
    is_low = block["part"].to_numpy() == block["low_part"].to_numpy()
    return block.filter(is_low), block.filter(~is_low)


def compute_spanning_links(links: list[np.ndarray]) -> np.ndarray:
    """Reduce links to a spanning forest with at most one outgoing link per node. Link arrays have shape (2, n)."""
    source, target = np.hstack([np.empty((2, 0), np.int64), *links])
    if not len(source):
        return np.stack([source, target])
    labels = label_components(pa.table({"source": source, "target": target}))
    root_links = np.stack([labels["node"].to_numpy(), labels["root"].to_numpy()])
    return root_links[:, root_links[0] != root_links[1]]


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in ``source`` or ``target`` to the ``smallest`` node of its connected component."""
    roots_df = materialize(component_roots(links_df))
    min_nodes_df = roots_df.groupBy("root").agg(F.min("node").alias("smallest"))
    return replace_stage(
        roots_df, skew_join(roots_df, min_nodes_df, "root").select("node", "smallest")
    )
