"""Resolve chains of links to their terminal nodes by pointer jumping, using O(log n) joins."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, replace_stage

logger = logging.getLogger(__name__)


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` and return its terminal node (``end``) and hop count (``steps``).

    ``links`` must have one row per node; a node without a row is terminal. Chains may merge. Nodes that lead
    into a cycle have no terminal node and are dropped.
    """
    initial_cols = (
        col("next").alias("end"),
        lit(1).cast("bigint").alias("steps"),
        lit(True).alias("open"),
    )
    paths = materialize(links.select("node", *initial_cols))
    prev_n_open, n_open = None, paths.count()
    while n_open not in (0, prev_n_open):
        successors = paths.select(
            col("node").alias("end"), struct("end", "steps", "open").alias("ahead")
        )
        extended_paths = skew_join(
            paths.filter("open"), successors, "end", "left"
        ).select(
            "node",
            coalesce("ahead.end", "end").alias("end"),
            (col("steps") + coalesce("ahead.steps", lit(0))).alias("steps"),
            coalesce("ahead.open", lit(False)).alias("open"),
        )
        paths = replace_stage(paths, extended_paths.union(paths.filter(~col("open"))))
        prev_n_open = n_open
        n_open = paths.filter("open").count()
        logger.info("%d chains are still open after a jump", n_open)
    return paths.filter(~col("open")).drop("open")
