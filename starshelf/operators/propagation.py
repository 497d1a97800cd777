"""Propagate seed values along graph edges in breadth-first waves until no more nodes are reachable."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starshelf.operators.chains import resolve_chain_ends
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, release, replace_stage

logger = logging.getLogger(__name__)

# Compact the results of this many waves into one table to keep later query plans small.
WAVES_PER_TABLE = 8


def propagate_means(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``value`` and the 1-based ``wave`` for every node that receives a propagated value.

    ``seeds`` has ``node`` and ``value`` columns. ``edges`` connects a non-seed ``source`` to a ``target``.
    In each wave, an unresolved source takes the mean of its targets that were resolved in earlier waves;
    duplicate edges count once per occurrence. There is no limit on the number of waves.

    The first wave resolves most sources. A remaining source with only one potentially resolvable target copies
    that target's value one wave later. Chains of such nodes are collapsed by pointer jumping, so only waves
    that resolve a source with multiple targets require a join.
    """
    weighted = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    first_wave = materialize(
        _aggregate_means(
            skew_join(weighted, seeds.withColumnRenamed("node", "target"), "target"),
            wave=1,
        )
    )
    unresolved = replace_stage(
        weighted,
        _filter_unresolved(
            weighted.filter(col("source") != col("target")), [first_wave]
        ),
    )
    candidate_targets = (
        unresolved.select("source")
        .union(first_wave.select("node"))
        .distinct()
        .toDF("target")
    )
    active_edges = replace_stage(
        unresolved, skew_join(unresolved, candidate_targets, "target", "left_semi")
    )

    degrees = active_edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("n"), F.min("target").alias("next")
    )
    chain_nodes = resolve_chain_ends(degrees.filter(col("n") == 1))
    branching = skew_join(
        active_edges,
        degrees.filter(col("n") > 1).select(col("node").alias("source")),
        "source",
    )
    collapsed = skew_join(
        branching,
        chain_nodes.withColumnRenamed("node", "target"),
        "target",
        "left",
        active_edges,
    ).select(
        "source",
        coalesce("end", "target").alias("target"),
        (coalesce("steps", lit(0)) + 1).alias("delay"),
        "weight",
    )
    resolved = _union_all(
        _propagate_until_converged(replace_stage(active_edges, collapsed), first_wave)
    )
    chain_values = skew_join(
        chain_nodes, resolved.withColumnRenamed("node", "end"), "end"
    )
    return resolved.union(
        chain_values.select("node", "value", (col("wave") + col("steps")).cast("int"))
    )


def _propagate_until_converged(
    edges: DataFrame, first_wave: DataFrame
) -> list[DataFrame]:
    """Propagate values over edges with a ``delay`` and return the DataFrames of resolved nodes.

    Each source is resolved from its earliest messages. The edges are materialized once; each wave joins them
    with the current frontier only, and rewrites only the pending messages.
    """

    def build_messages(frontier: DataFrame) -> DataFrame:
        joined = skew_join(
            edges, frontier.withColumnRenamed("node", "target"), "target"
        )
        return joined.select(
            "source", "weight", "value", (col("wave") + col("delay")).alias("wave")
        )

    messages = materialize(build_messages(first_wave))
    resolved = []
    while (wave := messages.agg(F.min("wave")).first()[0]) is not None:
        logger.info("settling wave %d", wave)
        if len(resolved) >= WAVES_PER_TABLE:
            stale_dfs = resolved
            resolved = [materialize(_union_all(resolved))]
            release(*stale_dfs)
        resolved.append(
            materialize(_aggregate_means(messages.filter(col("wave") == wave), wave))
        )
        pending = messages.filter(col("wave") > wave).union(
            build_messages(resolved[-1])
        )
        messages = replace_stage(messages, _filter_unresolved(pending, resolved))
    release(messages, edges)
    return [first_wave, *resolved]


def _aggregate_means(messages: DataFrame, wave: int) -> DataFrame:
    mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    return messages.groupBy(col("source").alias("node")).agg(
        mean.alias("value"), lit(wave).alias("wave")
    )


def _filter_unresolved(rows: DataFrame, resolved: list[DataFrame]) -> DataFrame:
    return rows.join(
        _union_all(resolved).select(col("node").alias("source")), "source", "left_anti"
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
