"""Reviewer analytics: profiles, cohorts and repeated reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    row_number,
    struct,
    try_divide,
)

from starshelf.functions.missing import nan_to_null, replace_nans_with_nulls
from starshelf.functions.reviews import (
    epoch_year,
    helpful_votes,
    review_year,
    total_votes,
)
from starshelf.functions.text import comparison_key, concat_with_lengths
from starshelf.operators.distribution import describe_columns
from starshelf.operators.skew import Salting

# Input review columns and output metric columns of a reviewer profile.
INPUT_COLUMNS = ("reviewer_id", "helpful", "overall", "review_time")
METRIC_COLUMNS = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)

_REVIEWER_PRODUCT_KEY = ("reviewer_id", "asin")


def tallies(reviews: DataFrame) -> DataFrame:
    """Aggregate the counts, sums and first review year needed to build each reviewer's profile.

    Unlike profiles, these partial aggregates can be merged exactly across batches.
    """
    rating = nan_to_null("overall")
    return (
        reviews.filter(col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("n_reviews"),
            count(rating).alias("n_ratings"),
            F.sum(rating).alias("rating_sum"),
            F.sum(helpful_votes("helpful")).alias("helpful_votes"),
            F.sum(total_votes("helpful")).alias("total_votes"),
            F.min(review_year("review_time")).alias("reviewing_since"),
        )
    )


def merge_reviewer_aggregates(
    partial_aggs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into one row per reviewer, applying any extra aggregate expressions."""
    additive_columns = (
        "n_reviews",
        "n_ratings",
        "rating_sum",
        "helpful_votes",
        "total_votes",
    )
    sums = [F.sum(name).alias(name) for name in additive_columns]
    return partial_aggs.groupBy("reviewer_id").agg(
        *sums, F.min("reviewing_since").alias("reviewing_since"), *extra_aggs
    )


def build_profiles_from_aggregates(
    aggregates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Derive the five profile metrics from each reviewer's aggregates and append any extra columns."""
    return aggregates.select(
        "reviewer_id",
        col("n_reviews").alias("number_products_rated"),
        try_divide("rating_sum", "n_ratings").alias("avg_ratings"),
        "reviewing_since",
        coalesce("helpful_votes", lit(0)).alias("helpful_votes"),
        coalesce("total_votes", lit(0)).alias("total_votes"),
        *extra_columns,
    )


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's review count, mean rating, first review year, helpful votes and total votes."""
    return build_profiles_from_aggregates(tallies(reviews))


def summary(reviews: DataFrame, approx: bool = False) -> DataFrame:
    """Summarize each profile metric's distribution across reviewers, with exact or approximate quartiles."""
    return describe_columns(build_reviewer_profiles(reviews), METRIC_COLUMNS, approx)


def compare_first_review_years(reviews: DataFrame) -> DataFrame:
    """Derive each reviewer's first review year from both the Unix timestamp and date string, and flag mismatches."""
    return (
        reviews.filter(col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(
            F.min(epoch_year("unix_review_time")).alias("epoch_year"),
            F.min(review_year("review_time")).alias("text_year"),
        )
        .withColumn("years_differ", col("epoch_year") != col("text_year"))
    )


def compute_cohort_activity(reviews: DataFrame) -> DataFrame:
    """Compute yearly activity and mean rating for each reviewer cohort, defined by first review year.

    Each window partition has one row per year, so none exceeds 10,000 rows.
    """
    rating = nan_to_null("overall")
    yearly_activity = (
        reviews.groupBy("reviewer_id", review_year("review_time").alias("review_year"))
        .agg(
            count("*").alias("reviews"),
            count(rating).alias("ratings"),
            F.sum(rating).alias("stars"),
        )
        .filter(col("reviewer_id").isNotNull() & col("review_year").isNotNull())
    )
    # Every member is active in the cohort's first year, so the maximum yearly reviewer count is the cohort size.
    cohort_size = F.max("n_reviewers").over(Window.partitionBy("reviewing_since"))
    return (
        yearly_activity.withColumn(
            "reviewing_since",
            F.min("review_year").over(Window.partitionBy("reviewer_id")),
        )
        .groupBy("reviewing_since", "review_year")
        .agg(
            count("*").alias("n_reviewers"),
            F.sum("reviews").alias("n_reviews"),
            try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        )
        .withColumn("active_share", col("n_reviewers") / cohort_size)
    )


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviewer-product pairs with multiple reviews. ``n_versions`` is 1 if all are exact duplicates.

    Text columns are only compared, so they are replaced with one short comparison key to reduce shuffle size.
    """
    keyed_reviews = replace_nans_with_nulls(reviews).filter(
        col("reviewer_id").isNotNull() & col("asin").isNotNull()
    )
    text_columns = [
        name
        for name, dtype in keyed_reviews.drop(*_REVIEWER_PRODUCT_KEY).dtypes
        if dtype == "string"
    ]
    compact = keyed_reviews.withColumn(
        "_texts", comparison_key(concat_with_lengths(*text_columns))
    ).drop(*text_columns)
    is_hot = Salting.measure(keyed_reviews, _REVIEWER_PRODUCT_KEY).is_hot()
    pair_stats = _aggregate_pairs_by_sorting(compact.filter(~is_hot)).unionByName(
        _aggregate_skewed_pairs(compact.filter(is_hot))
    )
    return pair_stats.filter(col("n_reviews") > 1)


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest rating per reviewer and product, breaking timestamp ties by highest rating."""
    valid_ratings = reviews.select(
        "reviewer_id", "asin", "unix_review_time", "overall"
    ).dropna()
    latest = F.max(struct("unix_review_time", "overall")).alias("latest")
    return (
        valid_ratings.groupBy("reviewer_id", "asin")
        .agg(latest)
        .select("reviewer_id", "asin", "latest.*")
    )


def _aggregate_pairs_by_sorting(reviews: DataFrame) -> DataFrame:
    """Compute each pair's counts and rating range in one shuffle, which sends all of a pair's rows to one task."""
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    reviews = reviews.withColumn("overall", col("overall") + 0.0)
    version_window = Window.partitionBy(*_REVIEWER_PRODUCT_KEY).orderBy(
        *reviews.drop(*_REVIEWER_PRODUCT_KEY).columns
    )
    pair_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = reviews.select(
        *_REVIEWER_PRODUCT_KEY,
        count("*").over(pair_window).alias("n_reviews"),
        dense_rank().over(version_window).cast("bigint").alias("n_versions"),
        F.min("overall").over(pair_window).alias("min_rating"),
        F.max("overall").over(pair_window).alias("max_rating"),
        row_number().over(version_window).alias("place"),
    )
    # The dense rank of a pair's last row equals its number of distinct versions.
    return ranked.filter(col("place") == col("n_reviews")).drop("place")


def _aggregate_skewed_pairs(reviews: DataFrame) -> DataFrame:
    """Compute counts and rating range for skewed pairs, grouping by version first to spread rows across tasks."""
    return (
        reviews.groupBy(*reviews.columns)
        .count()
        .groupBy(*_REVIEWER_PRODUCT_KEY)
        .agg(
            F.sum("count").alias("n_reviews"),
            count("*").alias("n_versions"),
            F.min("overall").alias("min_rating"),
            F.max("overall").alias("max_rating"),
        )
    )
