"""Referential integrity checks. Keys are compared exactly, and null keys never match."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from starshelf.operators.skew import Salting, skew_join


def mark_members(
    df: DataFrame,
    key: str,
    keys_from: DataFrame | None = None,
    clustered_by: Salting | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Add a boolean column per named table indicating whether it contains the row's key.

    No rows are dropped or duplicated. The tables' keys are unioned first, so a single join adds all flags.
    See :func:`skew_join` for ``keys_from``. Output of :meth:`Salting.cluster` is not shuffled
    again if the same salting of the key is passed as ``clustered_by``.
    """
    tagged_keys = [
        table.select(key, lit(index).alias("_table"))
        for index, table in enumerate(tables.values())
    ]
    flag_exprs = [
        bool_or(col("_table") == index).alias(name) for index, name in enumerate(tables)
    ]
    membership_df = (
        reduce(DataFrame.unionByName, tagged_keys).groupBy(key).agg(*flag_exprs)
    )
    if clustered_by:
        flagged_df = df.join(
            clustered_by.replicate(membership_df), clustered_by.salted_keys, "left"
        )
    else:
        flagged_df = skew_join(df, membership_df, key, "left", keys_from)
    return flagged_df.select(*df.columns, *tables).fillna(False, list(tables))


def summarize_dangling_references(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with ``n_references``, ``n_dangling``, ``n_dangling_keys`` and a 0/1 ``has_dangling`` flag.

    References are pre-aggregated by key, so a hot key contributes only one row to the join.
    """
    reference_counts = (
        child_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("_uses"))
    )
    parent_keys = parent_df.select(key).distinct().withColumn("_known", lit(True))
    is_dangling = col("_known").isNull()
    return reference_counts.join(parent_keys, key, "left").agg(
        coalesce(F.sum("_uses"), lit(0)).alias("n_references"),
        coalesce(F.sum(when(is_dangling, col("_uses"))), lit(0)).alias("n_dangling"),
        count_if(is_dangling).alias("n_dangling_keys"),
        (count_if(is_dangling) > 0).cast("int").alias("has_dangling"),
    )
