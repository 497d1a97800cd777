"""Point-in-time statistics, computed for each row from strictly earlier rows with the same key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rank, try_divide, when

from starshelf.operators.running import numeric_range_buckets, running_totals
from starshelf.operators.skew import Salting, skew_join
from starshelf.sources.scratch import materialize


def with_prior_stats(
    df: DataFrame, time_col: str, value_col: str, **keys: str
) -> DataFrame:
    """For each ``prefix=key``, add ``<prefix>_prior_count`` and ``<prefix>_prior_mean`` over earlier values.

    Rows with the same timestamp are excluded, and null keys have no history. The time and value columns must
    be numeric with no missing values. The input is scanned several times, so it should be materialized.

    Regular keys need a single window. Hot keys are salted across many window partitions instead, and get
    their statistics from a join with their history, aggregated per timestamp using bucketed running totals.
    """
    result = df
    for prefix, key in keys.items():
        salting = Salting.measure(df, [key])
        prepared_df = salting.spread(result)
        count, total = _prior_count_and_sum(salting.salted_keys, time_col, value_col)
        if salting.salts:
            history = materialize(
                _compute_prior_totals(
                    df.filter(salting.is_hot()), key, time_col, value_col
                )
            )
            prepared_df = prepared_df.withColumns({"_n": count, "_sum": total}).drop(
                "_salt"
            )
            prepared_df = skew_join(
                prepared_df, history, [key, time_col], "left", keys_from=df
            )
            count = coalesce("_n_before", "_n")
            total = coalesce("_sum_before", "_sum")
        count = when(col(key).isNotNull(), count).otherwise(0).cast("bigint")
        prior_stats = {
            f"{prefix}_prior_count": count,
            f"{prefix}_prior_mean": try_divide(total, count),
        }
        result = prepared_df.withColumns(prior_stats).select(
            *result.columns, *prior_stats
        )
    return result


def _prior_count_and_sum(
    keys: list[str], time_col: str, value_col: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys).orderBy(time_col)
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return rank().over(window) - 1, F.sum(value_col).over(cumulative_window) - F.sum(
        value_col
    ).over(same_time_window)


def _compute_prior_totals(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    per_time = df.groupBy(key, time_col).agg(
        F.count("*").alias("_n"), F.sum(value_col).alias("_sum")
    )
    totals = running_totals(
        per_time,
        [key],
        time_col,
        numeric_range_buckets(per_time, time_col),
        ["_n", "_sum"],
    )
    return totals.select(key, time_col, "_n_before", "_sum_before")
