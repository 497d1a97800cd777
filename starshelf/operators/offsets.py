"""Adjust mean item ratings for rater bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from starshelf.functions.missing import nan_to_null
from starshelf.operators.iteration import IterativeJoinContext
from starshelf.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5


def compute_bias_adjusted_means(
    df: DataFrame,
    item_col: str,
    rater_col: str,
    value_col: str,
    iterations: int = 10,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Return each item's ``count``, raw ``mean`` and ``adjusted`` mean with rater bias removed.

    The model is value = global mean + item bias + rater bias. Rater biases start at 0. Each
    iteration refits all item biases and then all rater biases, as the sum of the residuals divided by
    their count plus ``shrinkage``. Rows with a missing item, rater or value are dropped.
    """
    valid_df = df.select(
        item_col, rater_col, nan_to_null(value_col).alias("_value")
    ).dropna()
    pairs = valid_df.groupBy(item_col, rater_col).agg(
        F.count("*").alias("_n"), F.sum("_value").alias("_sum")
    )
    count = F.sum("_n")
    mean = try_divide(F.sum("_sum"), F.sum("_n"))

    with IterativeJoinContext(pairs) as join_ctx:
        global_mean = join_ctx.facts.agg(mean).first()[0] or 0.0
        residual = col("_sum") - col("_n") * (global_mean + col("_offset"))
        bias = F.sum(residual) / (count + shrinkage)
        join_item_biases = join_ctx.joiner(item_col)
        join_rater_biases = join_ctx.joiner(rater_col)

        ratings = join_ctx.facts.withColumn("_offset", lit(0.0))
        for iteration in range(1, iterations):
            item_biases = ratings.groupBy(item_col).agg(bias.alias("_offset"))
            rater_biases = (
                join_item_biases(item_biases)
                .groupBy(rater_col)
                .agg(bias.alias("_offset"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0:
                rater_biases = materialize(rater_biases)
            ratings = join_rater_biases(rater_biases)

        item_aggs = [
            count.alias("count"),
            mean.alias("mean"),
            (global_mean + bias).alias("adjusted"),
        ]
        return join_ctx.result(ratings.groupBy(item_col).agg(*item_aggs))
