"""Approximate aggregations using fixed-size, mergeable sketches, so tasks shuffle summaries instead of raw keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch with M counters has an error of at most 3.5 / M times the row count.
_FREQUENT_ITEMS_ERROR = 3.5


def approx_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values with HyperLogLog."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )
    # A merged sketch is estimated from its registers alone, so row order and duplicates cannot affect the result.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the frequent values with their ``approx_count`` and the exact ``total`` of non-null rows.

    Every value with a relative frequency of at least ``min_support`` is returned, and none below half of it.
    The count error is at most ``min_support * total / 4``. These bounds are deterministic, not probabilistic.
    """
    n_counters = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / min_support)
    max_results = math.ceil(2 / min_support)
    summary = df.filter(col(column).isNotNull()).agg(
        call_function(
            "approx_top_k", col(column), lit(max_results), lit(n_counters)
        ).alias("top"),
        count("*").alias("total"),
    )
    candidates = summary.select(inline("top").alias(column, "approx_count"), "total")
    return candidates.filter(col("approx_count") >= 0.75 * min_support * col("total"))
