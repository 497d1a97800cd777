"""Build evenly sized shards that co-locate linked rows, using balanced label propagation (Ugander and Backstrom, 2013).

Linked rows start evenly distributed. Each iteration moves rows to the shard that holds most of their neighbours,
highest gain first, subject to that shard's remaining capacity. Unlinked rows do not affect the edge cut, so they
are assigned last to balance the shards. Only DataFrame operations are used, and only per-shard totals are collected.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from starshelf.operators.running import running_totals
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize, release, replace_stage

logger = logging.getLogger(__name__)

CAPACITY_SLACK = 0.01
MAX_STEPS = 20
# Running totals are computed in slices of about this many rows, so no single task processes a whole shard.
SLICE_ROWS = 100_000

_MIN_SLICES = 1024
# Unlinked rows larger than this fraction of a shard are assigned first, so smaller rows can correct the imbalance.
_LARGE_ROW_FRACTION = 0.01
_GAIN_CLASSES = 16


def link_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link each duplicate (``source``) to the smallest id with the same text (``target``). Null text counts as empty."""
    digest = unhex(sha2(coalesce(text_column, lit("")), 256))
    digests = materialize(
        docs.select(col(id_column).alias("source"), digest.alias("digest"))
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("source").alias("target"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        skew_join(digests, duplicate_groups, "digest")
        .filter("source != target")
        .select("source", "target")
    )


def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
    slack: float = CAPACITY_SLACK,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index per shard. All columns are shuffled, so keep rows narrow.

    ``links`` holds ``source`` and ``target`` ids; direction, duplicates, self-loops and unknown ids are ignored. No
    move takes a shard above the mean shard size plus ``slack``, so oversized groups are split. Beyond that, a shard
    can exceed its target size only by single rows that straddle a boundary. When nearly all rows are linked, each
    iteration can move at most a ``slack`` fraction of them, and a value of about 0.1 works better than the default.

    Null or negative sizes count as 0. Rows with a null id have no links, and duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = greatest(col(size_column).cast("bigint"), lit(0))
    items = materialize(
        rows.select(
            struct("*").alias("row"), col(id_column).alias("id"), size.alias("size")
        )
    )
    n_rows, total_size, max_size = (
        value or 0
        for value in items.agg(count("*"), F.sum("size"), F.max("size")).first()
    )
    target_size = total_size / n_shards
    n_slices = max(_MIN_SLICES, n_rows // SLICE_ROWS)

    labels = _propagate_labels(
        items,
        links,
        n_shards,
        math.ceil(target_size * (1 + slack)),
        max_steps,
        n_slices,
    )
    items = replace_stage(
        items, skew_join(items, labels.select("id", "shard"), "id", "left")
    )
    release(labels)
    assigned = [items.filter(col("shard").isNotNull())]
    unassigned = items.filter(col("shard").isNull()).drop("shard")
    is_large = col("size") > target_size * _LARGE_ROW_FRACTION
    for subset in (
        [unassigned.filter(is_large), unassigned.filter(~is_large)]
        if max_size > target_size * _LARGE_ROW_FRACTION
        else [unassigned]
    ):
        loads = _compute_shard_loads(reduce(DataFrame.unionByName, assigned), n_shards)
        assigned.append(
            materialize(
                _fill_remaining_capacity(
                    subset,
                    [max(0.0, target_size - load) for load in loads],
                    [_slice("id", n_slices)],
                )
            )
        )

    counted = reduce(DataFrame.unionByName, assigned).withColumn("n", lit(1))
    with_slots = running_totals(
        counted, ["shard"], "id", [_slice("id", n_slices, salt=1)], ["n"]
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_slots.select(*input_columns, "shard", col("n_before").alias("slot"))


def _propagate_labels(
    items: DataFrame,
    links: DataFrame,
    n_shards: int,
    capacity: int,
    max_steps: int,
    n_slices: int,
) -> DataFrame:
    """Run label propagation and return ``id``, ``size`` and ``shard`` for every linked id."""
    endpoints = [
        col(name).cast(items.schema["id"].dataType) for name in ("source", "target")
    ]
    both_directions = array(
        *[
            struct(src.alias("id"), dst.alias("neighbour"))
            for src, dst in (endpoints, endpoints[::-1])
        ]
    )
    edges = materialize(
        links.select(inline(both_directions)).filter("id != neighbour").distinct()
    )
    seeds = edges.groupBy("id").agg(least(F.min("neighbour"), "id").alias("seed"))
    nodes = items.groupBy("id").agg(F.sum("size").alias("size")).join(seeds, "id")
    # Rows with the same smallest neighbour are adjacent in the initial ordering.
    initial_labels = _fill_remaining_capacity(
        nodes,
        [1.0] * n_shards,
        [_slice("seed", n_slices), _slice("id", _MIN_SLICES, salt=1)],
    )
    labels = materialize(initial_labels.drop("seed"))

    for step in range(max_steps):
        quota = lit(
            [capacity - load for load in _compute_shard_loads(labels, n_shards)]
        )[col("wish")]
        proposals = materialize(_propose_moves(edges, labels, quota))
        # Move in one direction per iteration; otherwise neighbours would swap shards instead of converging.
        is_upward = col("wish") > col("shard")
        gains = dict(proposals.groupBy(is_upward).agg(F.sum("gain")).collect())
        logger.info(
            "step %d: moves within the quotas could save %d cut links",
            step,
            sum(gains.values()),
        )
        if not gains:
            break
        candidates = proposals.filter(is_upward == max(sorted(gains), key=gains.get))
        priority = _slice("id", n_slices) - least("gain", lit(_GAIN_CLASSES)) * n_slices
        ranked = running_totals(candidates, ["wish"], "id", [priority], ["size"])
        accepted = ranked.filter(col("size_before") + col("size") <= quota).select(
            "id", "wish"
        )
        new_labels = labels.join(accepted, "id", "left").select(
            "id", "size", coalesce("wish", "shard").alias("shard")
        )
        labels = replace_stage(labels, new_labels)
        release(proposals)
    release(edges)
    return labels


def _propose_moves(edges: DataFrame, labels: DataFrame, quota: Column) -> DataFrame:
    """Return the best shard with capacity (``wish``) and the ``gain`` for each row whose move reduces the edge cut."""
    neighbour_labels = labels.select(
        col("id").alias("neighbour"), col("shard").alias("wish")
    )
    neighbour_counts = (
        skew_join(edges, neighbour_labels, "neighbour")
        .groupBy("id", "wish")
        .agg(count("*").alias("n"))
    )
    is_current_shard = col("wish") == col("shard")
    counts_by_node = neighbour_counts.join(labels, "id").groupBy("id", "size", "shard")
    candidates = counts_by_node.agg(
        F.max(when(is_current_shard, col("n")).otherwise(0)).alias("home"),
        F.max(
            when(~is_current_shard & (col("size") <= quota), struct("n", "wish"))
        ).alias("best"),
    )
    gain = col("best.n") - col("home")
    return candidates.filter(gain > 0).select(
        "id", "size", "shard", "best.wish", gain.alias("gain")
    )


def _fill_remaining_capacity(
    rows: DataFrame, capacities: Sequence[float], slices: Sequence[Column]
) -> DataFrame:
    """Add ``shard`` by splitting the rows' cumulative size into ranges proportional to the remaining capacities."""
    capacities = capacities if any(capacities) else [1.0] * len(capacities)
    *upper_bounds, total_capacity = accumulate(capacities)
    midpoint = try_divide(col("size_before") + col("size") / 2, "size_total")
    with_midpoints = running_totals(rows, [], "id", slices, ["size"]).withColumn(
        "middle", midpoint
    )
    return with_midpoints.select(
        *rows.columns,
        _bisect(
            col("middle"), [bound / total_capacity for bound in upper_bounds]
        ).alias("shard"),
    )


def _bisect(value: Column, boundaries: Sequence[float], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``boundaries`` less than or equal to ``value``."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_branch = _bisect(value, boundaries[mid + 1 :], offset + mid + 1)
    return when(
        value < boundaries[mid], _bisect(value, boundaries[:mid], offset)
    ).otherwise(upper_branch)


def _slice(column: str, n_slices: int, salt: int = 0) -> Column:
    return pmod(xxhash64(lit(salt), column), lit(n_slices))


def _compute_shard_loads(assigned: DataFrame, n_shards: int) -> list[int]:
    size_by_shard = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return [size_by_shard.get(shard, 0) for shard in range(n_shards)]
