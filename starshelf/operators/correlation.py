"""Pearson correlation over pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    rint,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from starshelf.functions.missing import nan_to_null
from starshelf.functions.numbers import clamp_to_unit_range
from starshelf.sources.tables import create_local_df


def correlation(
    df: DataFrame, x_col: str, y_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for each group with at least one complete pair.

    The correlation is null if either column is constant. Spark's ``corr`` raises on a constant column, and
    rounding can give such a column a tiny variance, so constant columns are detected by comparing min and max.
    """
    x, y = col("_x"), col("_y")
    pairs = df.select(
        *by,
        nan_to_null(col(x_col).cast("double")).alias("_x"),
        nan_to_null(col(y_col).cast("double")).alias("_y"),
    ).filter(x.isNotNull() & y.isNotNull())
    both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return pairs.groupBy(*by).agg(
        count("*").alias("n_pairs"),
        when(both_non_constant, clamp_to_unit_range(r)).alias("correlation"),
    )


def joined_correlation(
    left: DataFrame, x_col: str, right: DataFrame, y_col: str, key: str
) -> DataFrame:
    """Compute the ``correlation`` over a many-to-many inner join on ``key``.

    The row-level join is never executed. Each side is pre-aggregated to its moments per key, and a key
    with m left rows and n right rows is weighted by m * n.
    """

    def compute_moments(df: DataFrame, column: str, side: str) -> DataFrame:
        value = col("value")
        values = df.select(key, col(column).cast("double").alias("value")).dropna()
        summary = struct(
            count("*").cast("double").alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
        return values.groupBy(key).agg(summary.alias(side))

    moments = compute_moments(left, x_col, "x").join(
        compute_moments(right, y_col, "y"), key
    )
    weight = col("x.n") * col("y.n")
    means = [
        try_divide(F.sum(weight * col(f"{side}.mean")), F.sum(weight)).alias(side)
        for side in "xy"
    ]
    moments_with_means = moments.withColumn(
        "centre", moments.agg(struct(*means)).scalar()
    )
    dx, dy = (col(f"{side}.mean") - col(f"centre.{side}") for side in "xy")

    sum_squares_product = F.sum(weight * (col("x.variance") + dx * dx)) * F.sum(
        weight * (col("y.variance") + dy * dy)
    )
    r = try_divide(F.sum(weight * dx * dy), sqrt(sum_squares_product))
    both_non_constant = (F.min("x.min") < F.max("x.max")) & (
        F.min("y.min") < F.max("y.max")
    )
    return moments_with_means.agg(
        when(both_non_constant, clamp_to_unit_range(r)).alias("correlation")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair ``column_a``, ``column_b`` in a single scan.

    Each unordered pair is computed once, so the matrix is exactly symmetric.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, `{a}`, `{b}`" for pair_id, (a, b) in enumerate(pairs)
    )
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    correlations = correlation(
        numeric_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"),
        "x",
        "y",
        ["pair"],
    )
    ordered_pairs = {
        (pair_id, *names)
        for pair_id, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
    }
    pairs_df = create_local_df(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair int, column_a string, column_b string",
    )
    r = col("correlation")
    return pairs_df.join(correlations, "pair", "left").select(
        "column_a",
        "column_b",
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        when(col("column_a") == col("column_b"), rint(r))
        .otherwise(r)
        .alias("correlation"),
    )
