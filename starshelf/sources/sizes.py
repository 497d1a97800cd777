"""Estimate DataFrame sizes from query plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of a DataFrame's inputs. Inputs of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
