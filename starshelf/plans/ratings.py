"""Product rating queries."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import history, prices, ratings
from starshelf.jobs import summaries
from starshelf.operators.sketches import heavy_hitters
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each product."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return ratings.with_rating_stats(products.select("asin"), reviews)


def product_rating_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save summary statistics for per-product mean ratings and rating counts."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return summaries.product_rating_stats(
        products, reviews, resolve_output_dir(spark, output_dir)
    )


def product_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rating histogram for each reviewed ASIN."""
    return ratings.count_ratings_by_star(load(spark, data_dir, "reviews"))


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated products per category, among those with at least five ratings."""
    return ratings.get_top_rated_products(
        *load_products_and_reviews(spark, data_dir), k
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias."""
    return ratings.compute_bias_adjusted_ratings(load(spark, data_dir, "reviews"))


def frequent_products_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate which products have at least ``share`` of all reviews, without shuffling by product."""
    frequent_df = heavy_hitters(load(spark, data_dir, "reviews"), "asin", share)
    return frequent_df.toDF("asin", "approx_reviews", "total_reviews")


def review_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its product's price and category and point-in-time averages of prior ratings."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return history.build_rating_history(
        reviews, prices.select_price_and_category(products)
    )


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of the global, product and reviewer mean baselines on a time-based test split."""
    return history.compute_baseline_errors(*load_products_and_reviews(spark, data_dir))
