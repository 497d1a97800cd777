"""Rank values by frequency, and rows within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from starshelf.operators.running import running_totals

_TIE_BUCKET_CHARACTERS = 3
_ROW_NUMBER_BUCKETS = 2**16


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` and ``rank`` of each non-null string, ranked by descending count and then by value.

    The ranking is bucketed by count and by string prefix, which splits up the long tail of ties. Only
    values with the same count and prefix have to be sorted in the same task.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .withColumn("_values", lit(1))
    )
    negated_count = -col("count")
    buckets = [struct(negated_count, substring(column, 1, _TIE_BUCKET_CHARACTERS))]
    ranked = running_totals(
        counts, [], struct(negated_count, column), buckets, ["_values"]
    )
    return ranked.select(column, "count", (col("_values_before") + 1).alias("rank"))


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique 0-based row number that depends only on the data. Duplicate rows get consecutive numbers."""
    row = struct(*df.columns)
    buckets = [pmod(xxhash64(row), lit(_ROW_NUMBER_BUCKETS))]
    numbered = running_totals(
        df.withColumn("_rows", lit(1)), [], row, buckets, ["_rows"]
    )
    return numbered.select(*df.columns, col("_rows_before").alias(output_col))


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``rank``.

    Spark also applies a ``row_number`` limit of up to 1000 before the shuffle, so a task receives
    at most ``k`` rows per group from each input partition, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
