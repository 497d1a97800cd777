"""PageRank with a fixed number of iterations.

Standard power iteration propagates scores along the edges and then distributes the teleport probability
and dangling-node mass uniformly over all nodes. That uniform term needs a global sum, which would block
the cluster once per iteration. Because the update is linear, this module instead propagates one unit of
mass per node for 1, 2, ... steps, derives the uniform terms from the per-step totals afterwards, and uses
them as weights when summing the steps. The scores equal those of standard power iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit

from starshelf.operators.iteration import IterativeJoinContext
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 10


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add ``in_degree``, ``out_degree`` and ``score`` to ``nodes``, which is keyed by ``node``.

    ``edges`` must contain distinct (``source``, ``target``) pairs of nodes. Scores start uniform and sum to 1.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges.select("source", "target"))
    edge_weights = edges.groupBy("source").agg((damping / count("*")).alias("share"))
    n_nodes = nodes.count()

    with IterativeJoinContext(skew_join(edges, edge_weights, "source")) as join_ctx:
        mass_by_step = _propagate_mass(join_ctx, iterations)
        totals = dict(mass_by_step.groupBy("steps").sum("mass").collect())
        weights = _step_weights(
            [
                n_nodes or 1,
                *[totals.get(step, 0.0) for step in range(1, iterations + 1)],
            ]
        )
        weighted_mass = col("mass") * get(lit(weights), col("steps"))
        inflow = join_ctx.result(
            mass_by_step.groupBy("node").agg(F.sum(weighted_mass).alias("inflow"))
        )

    endpoints = edges.selectExpr(
        "stack(2, target, 1, 0, source, 0, 1) AS (node, incoming, outgoing)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("incoming").alias("n_in"), F.sum("outgoing").alias("n_out")
    )
    return (
        nodes.join(degrees, "node", "left")
        .join(inflow, "node", "left")
        .select(
            *nodes.columns,
            coalesce("n_in", lit(0)).alias("in_degree"),
            coalesce("n_out", lit(0)).alias("out_degree"),
            (weights[0] + coalesce("inflow", lit(0.0))).alias("score"),
        )
    )


def _propagate_mass(join_ctx: IterativeJoinContext, n_steps: int) -> DataFrame:
    """Return the ``mass`` at each ``node`` after 1 to ``n_steps`` ``steps``, starting from one unit per node."""
    join_edges = join_ctx.joiner("source")
    messages = join_ctx.facts.withColumn("mass", lit(1.0))
    checkpoints, pending = [], []
    for step in range(1, n_steps + 1):
        # The next join implies this filter. Making it explicit lets both uses of a step share a plan and shuffle.
        by_target = messages.filter(col("target").isNotNull()).groupBy(
            col("target").alias("node")
        )
        mass = by_target.agg(F.sum(col("mass") * col("share")).alias("mass"))
        pending.append(mass.withColumn("steps", lit(step)))
        if len(pending) == STEPS_PER_CHECKPOINT or step == n_steps:
            checkpoints.append(materialize(reduce(DataFrame.unionByName, pending)))
            pending = []
            mass = checkpoints[-1].filter(col("steps") == step)
        messages = join_edges(mass.select(col("node").alias("source"), "mass"))
    return reduce(DataFrame.unionByName, checkpoints)


def _step_weights(totals: Sequence[float]) -> list[float]:
    """Compute each step's weight from the total mass per step; ``totals[0]`` is the node count.

    Each iteration shifts the weights by one step and prepends the weight that makes the scores sum to 1.
    """
    weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:])
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights
