"""Distributed running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starshelf.functions.numbers import log_scale_bucket
from starshelf.sources.sizes import input_bytes

# Below this input size, a single task can sort a bucket even if it contains every row.
FINE_SLICING_BYTES = 256 * 2**20


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    buckets: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the group's preceding rows) and ``<name>_total`` for each of ``sum_cols``.

    A window over ``keys`` would sort each group in one task. Instead, ``buckets``, listed from coarse to fine,
    split a group into contiguous ranges that are summed in parallel, and only their subtotals are passed to
    the next level. Bucket values must be non-decreasing in ``order_by``, which must be unique within a group.
    Null keys form their own group.
    """
    levels = {f"_level_{depth}": column for depth, column in enumerate(buckets)}
    return _compute_running_totals(
        df.withColumns(levels), keys, order_by, list(levels), sum_cols
    ).drop(*levels)


def numeric_range_buckets(df: DataFrame, column: str) -> list[Column]:
    """Return order-preserving bucket expressions for a numeric column of any scale or distribution.

    There are 2^52 doubles between consecutive powers of two. Two levels limit a bucket to a few million members.
    """
    bits = (10,) if input_bytes(df) < FINE_SLICING_BYTES else (10, 31)
    return [log_scale_bucket(col(column), 2**n) for n in bits]


def _compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    levels: list[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    def sum_over(window: WindowSpec, suffix: str) -> dict[str, Column]:
        return {
            f"{name}_{suffix}": coalesce(F.sum(name).over(window), lit(0))
            for name in sum_cols
        }

    def build_preceding_window(*partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if not levels:
        return df.withColumns(
            sum_over(build_preceding_window(*keys), "before")
            | sum_over(Window.partitionBy(*keys), "total")
        )

    # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
    bucket_key = struct(*keys, *levels)
    subtotals = df.groupBy(*keys, *levels).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = _compute_running_totals(
        subtotals, keys, levels[-1], levels[:-1], sum_cols
    ).select(
        bucket_key.alias("_run"),
        *[col(f"{name}_before").alias(f"{name}_offset") for name in sum_cols],
        *[f"{name}_total" for name in sum_cols],
    )
    local_sums = df.withColumn("_run", bucket_key).withColumns(
        sum_over(build_preceding_window("_run"), "within")
    )
    return local_sums.join(offsets, "_run").select(
        *df.columns,
        *[
            (col(f"{name}_offset") + col(f"{name}_within")).alias(f"{name}_before")
            for name in sum_cols
        ],
        *[f"{name}_total" for name in sum_cols],
    )
