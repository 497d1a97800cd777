"""Rating history: point-in-time features, baseline evaluation and yearly summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    sqrt,
    try_divide,
    when,
)

from starshelf.functions.missing import nan_to_null
from starshelf.functions.reviews import helpful_votes, review_year, total_votes
from starshelf.operators.priors import with_prior_stats
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df

# Train/test cutoff (2024-01-01T00:00:00Z). Models are trained on earlier reviews and tested on the rest.
TEST_PERIOD_START = 1_704_067_200


def get_timestamped_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return reviews that have a rating, a timestamp and a matching product, joined to the product's columns."""
    ratings = reviews.select("reviewer_id", "asin", "unix_review_time", "overall")
    matched = skew_join(
        ratings.dropna(subset=["unix_review_time", "overall"]), products, "asin"
    )
    return matched.select(*ratings.columns, *products.drop("asin").columns)


def with_prior_rating_stats(materialized_ratings: DataFrame) -> DataFrame:
    """Add the count and mean of strictly earlier ratings, per product and per reviewer.

    The current rating and any others with the same timestamp are excluded to prevent label leakage.
    """
    return with_prior_stats(
        materialized_ratings,
        "unix_review_time",
        "overall",
        product="asin",
        reviewer="reviewer_id",
    )


def build_rating_history(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each timestamped rating with its product's columns and prior rating statistics."""
    return with_prior_rating_stats(
        materialize(get_timestamped_ratings(reviews, products))
    )


def compute_baseline_errors(
    products: DataFrame, reviews: DataFrame, test_start: float = TEST_PERIOD_START
) -> DataFrame:
    """Compute the test RMSE of baselines that predict the global, product or reviewer mean training rating.

    Keys with no training ratings fall back to the global mean. Squared errors are derived from each
    key's count, sum and sum of squares, which avoids joining the means back to the reviews.
    """
    predictor_keys = {
        "global_mean": lit("all"),
        "product_mean": col("asin"),
        "reviewer_mean": col("reviewer_id"),
    }
    is_test = col("unix_review_time") >= test_start
    test_rating = when(is_test, col("overall"))
    train_rating = when(~is_test, col("overall"))
    key_stats = (
        get_timestamped_ratings(reviews, products.select("asin"))
        .withColumns(predictor_keys)
        .unpivot(
            ["unix_review_time", "overall"], list(predictor_keys), "predictor", "key"
        )
        .groupBy("predictor", "key")
        .agg(
            count(train_rating).alias("n_trained"),
            F.sum(train_rating).alias("sum_trained"),
            count(test_rating).alias("n"),
            F.sum(test_rating).alias("sum"),
            F.sum(test_rating * test_rating).alias("squares"),
        )
        .withColumn(
            "own_mean",
            when(col("key").isNotNull(), try_divide("sum_trained", "n_trained")),
        )
    )

    def sum_over_fallback_keys(column_name: str) -> Column:
        return coalesce(F.sum(when(col("own_mean").isNull(), col(column_name))), lit(0))

    def compute_sse_reduction(
        prediction: Column, n: Column, rating_sum: Column
    ) -> Column:
        """Return the ratings' sum of squares minus the prediction's sum of squared errors (SSE)."""
        return prediction * (2 * rating_sum - n * prediction)

    global_mean = try_divide(F.sum("sum_trained"), F.sum("n_trained"))
    key_sse_reduction = coalesce(
        F.sum(compute_sse_reduction(col("own_mean"), col("n"), col("sum"))), lit(0)
    )
    sse = (
        F.sum("squares")
        - key_sse_reduction
        - compute_sse_reduction(
            global_mean, sum_over_fallback_keys("n"), sum_over_fallback_keys("sum")
        )
    )
    errors = key_stats.groupBy("predictor").agg(
        F.sum("n").alias("test_rows"),
        when(col("predictor") != "global_mean", sum_over_fallback_keys("n")).alias(
            "n_fallback"
        ),
        sqrt(F.abs(try_divide(sse, F.sum("n")))).alias("rmse"),
    )
    predictors = create_local_df(
        reviews.sparkSession, [(name,) for name in predictor_keys], "predictor string"
    )
    return predictors.join(errors, "predictor", "left").fillna(
        0, ["test_rows", "n_fallback"]
    )


def summarize_reviews_by_year(reviews: DataFrame) -> DataFrame:
    """Aggregate review and rating counts, mean rating, votes and text length by year, including the null year."""
    rating = nan_to_null("overall")
    additive_metrics = {
        "helpful_votes": helpful_votes("helpful"),
        "total_votes": total_votes("helpful"),
        "text_chars": length("review_text"),
    }
    return reviews.groupBy(review_year("review_time").alias("review_year")).agg(
        count("*").alias("n_reviews"),
        count(rating).alias("n_ratings"),
        avg(rating).alias("mean_rating"),
        *[
            coalesce(F.sum(metric), lit(0)).alias(name)
            for name, metric in additive_metrics.items()
        ],
    )
