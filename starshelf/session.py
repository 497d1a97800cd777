"""Build a SparkSession tuned for the library's jobs.

The tuning is optional: every job produces the same results on an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition is below this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single job suite or micro-batch loop exceeds the default cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("starshelf").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with its runtime config, including file system options, and apply ``overrides``."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(overrides)
    )
