"""Queries over products, categories and sales ranks."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import categories
from starshelf.jobs import features, summaries
from starshelf.operators.profiling import feature_stats, lookup_by_key, preview
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews

EXAMPLE_ASIN = "Q75HYTK5QS"


def product_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` products, ordered by ASIN."""
    return preview(load(spark, data_dir, "products"), "asin", n_rows)


def product_lookup(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_ASIN
) -> DataFrame:
    """Look up a product by ASIN."""
    return lookup_by_key(load(spark, data_dir, "products"), "asin", asin)


def product_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category with its sales ranks exploded into rows."""
    return categories.explode_sales_ranks(load(spark, data_dir, "products"))


def category_rank_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics for the flattened categories and sales ranks."""
    products = load(spark, data_dir, "products")
    return summaries.category_rank_stats(
        products, resolve_output_dir(spark, output_dir)
    )


def product_first_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its first category and first sales rank."""
    return categories.get_first_sales_ranks(load(spark, data_dir, "products"))


def first_rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category and sales rank statistics, counting each product exactly once."""
    first_ranks = categories.get_first_sales_ranks(load(spark, data_dir, "products"))
    return feature_stats(
        first_ranks, ["best_sales_rank"], ["first_category", "best_sales_category"]
    )


def product_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a wide table of rating, category, rank, also-viewed and imputed features, with one row per product."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return features.store_product_features(
        products, reviews, resolve_output_dir(spark, output_dir)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top-level categories by product count."""
    return categories.counts(load(spark, data_dir, "products"))


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and mean price under each node of the category hierarchy."""
    return categories.summarize_category_hierarchy(load(spark, data_dir, "products"))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each category's product count, missing values, prices and ratings."""
    return categories.profile(*load_products_and_reviews(spark, data_dir))


def distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reviewers and reviewed products per category."""
    return categories.summarize_category_reviews(
        *load_products_and_reviews(spark, data_dir)
    )
