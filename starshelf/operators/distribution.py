"""Summary statistics and exact or approximate quantiles of a numeric column.

Spark's built-in exact ``percentile`` collects all distinct values of a group in one task. The exact operators
here count each distinct value in parallel, compute cumulative counts by range bucket, and look up the
quantiles by rank. Without ``by`` they return exactly one row, even for empty input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from starshelf.functions.missing import nan_to_null
from starshelf.operators.running import numeric_range_buckets, running_totals
from starshelf.sources.tables import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}
DEFAULT_RANK_ERROR = 0.0001


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, the named exact quantiles and ``max`` per group.

    Missing values are ignored, but a group with only missing values still gets a row. Quantiles are interpolated
    linearly between the two nearest values. ``weight`` names an optional column of frequency weights.
    """
    value = col("_value")
    n = col("_n")
    total = col("_n_total")
    deviation = value - try_divide("_sum_total", total)
    variance = when(F.min(value) == F.max(value), 0.0).otherwise(
        try_divide(F.sum(n * deviation * deviation), F.sum(n) - 1)
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = fraction * (total - 1)
        lower = _value_at_rank(floor(position))
        upper = _value_at_rank(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        _ranked_values(df, column, by, weight)
        .groupBy(*by)
        .agg(
            coalesce(F.sum(n), lit(0)).alias("count"),
            _mean().alias("mean"),
            when(F.sum(n) > 1, sqrt(variance)).alias("std"),
            F.min(value).alias("min"),
            *[
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ],
            F.max(value).alias("max"),
        )
    )


def describe_approx(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute the columns of :func:`describe` in one aggregation, estimating quantiles with a mergeable sketch.

    Each quantile is a value of the column whose rank is off by at most ``rank_error`` times the count.
    """
    value = nan_to_null(col(column).cast("double"))
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        count(value).alias("count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(value).alias("max"),
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], approx: bool = False
) -> DataFrame:
    """Summarize numeric columns in a single scan, returning one row per column with its name in ``measure``."""
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    unpivoted_df = numeric_df.unpivot([], list(columns), "measure", "value")
    summary = (describe_approx if approx else describe)(
        unpivoted_df, "value", ["measure"]
    )
    measures = create_local_df(
        df.sparkSession, [(name,) for name in columns], "measure string"
    )
    return measures.join(summary, "measure", "left").fillna({"count": 0})


def compute_mean_and_median(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` and exact lower ``median`` (the ceil(n/2)-th smallest of n values) per group."""
    median = _value_at_rank(floor((col("_n_total") - 1) / 2))
    return (
        _ranked_values(df, column, by)
        .groupBy(*by)
        .agg(_mean().alias("mean"), median.alias("median"))
    )


def _ranked_values(
    df: DataFrame, column: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each distinct ``_value`` per group, with its frequency ``_n`` and zero-based first rank ``_n_before``."""
    value = nan_to_null(col(column).cast("double"))
    occurrences = when(value.isNotNull(), col(weight) if weight else 1).otherwise(0)
    histogram = df.groupBy(*by, value.alias("_value")).agg(
        F.sum(occurrences).alias("_n")
    )
    histogram = histogram.withColumn("_sum", col("_value") * col("_n"))
    return running_totals(
        histogram,
        by,
        "_value",
        numeric_range_buckets(histogram, "_value"),
        ["_n", "_sum"],
    )


def _value_at_rank(rank: Column) -> Column:
    contains_rank = (col("_n_before") <= rank) & (rank < col("_n_before") + col("_n"))
    return F.max(when(contains_rank, col("_value")))


def _mean() -> Column:
    return try_divide(F.sum("_sum"), F.sum("_n"))
