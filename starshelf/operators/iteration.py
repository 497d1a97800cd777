"""Support for iterative jobs that repeatedly join a large static table with a changing one."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from starshelf.concurrency import compute_partition_count
from starshelf.operators.skew import Salting
from starshelf.session import clone_session
from starshelf.sources.scratch import materialize, persisted

MIN_ROWS_PER_PARTITION = 10_000
MAX_ROWS_PER_PARTITION = 2_000_000

_FIXED_PLANS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Let all iterations share one generated class, so that the JVM compiles it only once.
    "spark.sql.codegen.useIdInClassName": "false",
}


class IterativeJoinContext(ExitStack):
    """Context manager that shuffles ``facts`` once and reuses the cached partitions for every join.

    Jobs run in a cloned session, with the partition count derived from the row count and with adaptive
    query execution and automatic broadcast joins disabled. Aggregation output is then co-partitioned with
    the cached facts, so a join and the following aggregation need only one shuffle in total.
    """

    def __init__(self, facts: DataFrame):
        super().__init__()
        self._caller = facts.sparkSession
        session = clone_session(self._caller, _FIXED_PLANS)
        self.facts = materialize(facts, session)
        n_cores = session.sparkContext.defaultParallelism
        n_partitions = compute_partition_count(
            self.facts.count(), MIN_ROWS_PER_PARTITION, MAX_ROWS_PER_PARTITION, n_cores
        )
        # Spark does not treat a single partition as hash-partitioned, and would shuffle it again.
        session.conf.set("spark.sql.shuffle.partitions", max(n_partitions, 2))

    def joiner(self, key: str) -> Callable[[DataFrame], DataFrame]:
        """Return a function that inner-joins the facts with an aggregate of them on ``key``. Hot keys are salted.

        The aggregate has no more rows than the facts, so each of its partitions fits in an in-memory hash table.
        """
        salting = Salting.measure(self.facts, [key])
        join_keys = salting.salted_keys
        cached_facts = self.enter_context(
            persisted(salting.spread(self.facts).repartition(*join_keys))
        )
        return lambda other: cached_facts.join(
            salting.replicate(other).hint("shuffle_hash"), join_keys
        ).drop("_salt")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the caller's session, so that it remains usable after the context exits."""
        return materialize(df, self._caller)
