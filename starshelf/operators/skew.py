"""Salted joins for data skewed by a few hot keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle,
which is not the case for aggregated or cached inputs. These joins detect hot keys, salt their rows across
many tasks, and replicate only the matching rows of the other side. The result equals that of a regular join.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starshelf.concurrency import shuffle_partitions
from starshelf.sources.sizes import input_bytes, will_be_broadcast

# Below this input size, a single task can easily process every row, so skew does not matter.
SMALL_INPUT_BYTES = 8 * 2**20
# Keys with fewer rows than this are not worth salting, regardless of the partition count.
MIN_HOT_ROWS = 50_000
SAMPLE_FRACTION = 0.001
# Split hot keys into buckets smaller than an average partition, since several salts may hash to one partition.
SALTS_PER_SHARE = 4

# Cache salt counts so that repeated joins sample a DataFrame only once per set of join keys.
_MEASURED: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], dict[int, int]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class Salting:
    """Salting plan that maps the hash of each hot key to its number of salts."""

    keys: tuple[str, ...]
    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, facts: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect hot keys: those with at least as many rows as an average shuffle partition.

        Hot keys cannot outnumber partitions, and salt counts scale with row counts, so replication of the
        other side is bounded too. Sampling affects only the partitioning, never which rows are returned.
        """
        keys = tuple(keys)
        cache = _MEASURED.setdefault(facts, {})
        if keys not in cache:
            cache[keys] = (
                _salt_counts(facts, keys)
                if input_bytes(facts) >= SMALL_INPUT_BYTES
                else {}
            )
        return cls(keys, cache[keys])

    @property
    def salted_keys(self) -> list[str]:
        """The columns to partition or join on after salting."""
        return [*self.keys, "_salt"] if self.salts else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._is_among(self.salts) if self.salts else lit(False)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt hot keys by input partition ID, which splits even exact duplicates and is stable across retries."""
        if not self.salts:
            return facts
        return facts.withColumn("_salt", spark_partition_id() % self._salts_of_key())

    def cluster(self, facts: DataFrame) -> DataFrame:
        """Repartition by the salted join keys. Hot keys are salted by row hash, so duplicates stay co-located."""
        if self.salts:
            facts = facts.withColumn(
                "_salt", pmod(F.hash(*facts.columns), self._salts_of_key())
            )
        return facts.repartition(*self.salted_keys)

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self.salts:
            return dimension
        return dimension.withColumn(
            "_salt", explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        """Return each row's salt count. Counts are powers of two, so a few set lookups cover all hot keys."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.salts.items():
            hashes_by_count[count].append(key_hash)
        cases = [
            when(self._is_among(hashes), count)
            for count, hashes in sorted(hashes_by_count.items())
        ]
        return coalesce(*cases, lit(1))

    def _is_among(self, hashes: Iterable[int]) -> Column:
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        hash_literals = ", ".join(f"{value}L" for value in sorted(hashes))
        return expr(f"xxhash64({quoted_keys}) IN ({hash_literals})")


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``facts.join(dimension, on, how)``, salting any hot keys in ``facts``.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``facts`` is expensive to compute,
    pass a cheaper DataFrame with the same keys as ``keys_from`` to sample instead. Salting is skipped when
    the dimension is small enough for Spark to broadcast, because ``facts`` is then not shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    _require_equal_types(facts, dimension, keys)
    sample_source = facts if keys_from is None else keys_from
    if input_bytes(sample_source) < SMALL_INPUT_BYTES or will_be_broadcast(dimension):
        return facts.join(dimension, keys, how)
    salting = Salting.measure(sample_source, keys)
    return (
        salting.spread(facts)
        .join(salting.replicate(dimension), salting.salted_keys, how)
        .drop("_salt")
    )


def _salt_counts(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    counts = (
        facts.select(xxhash64(*keys).alias("hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    avg_partition_rows = counts.select(
        F.sum("count") / shuffle_partitions(facts.sparkSession)
    ).scalar()
    skew_ratio = col("count") / greatest(
        avg_partition_rows, lit(MIN_HOT_ROWS * SAMPLE_FRACTION)
    )
    hot_keys = (
        counts.select("hash", skew_ratio.alias("shares"))
        .filter(col("shares") >= 1)
        .collect()
    )
    return {
        key_hash: 2 ** math.ceil(math.log2(ratio * SALTS_PER_SHARE))
        for key_hash, ratio in hot_keys
    }


def _require_equal_types(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> None:
    """Validate that join key types match. Different types hash differently, so only one side would be salted."""
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (facts, dimension)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )
