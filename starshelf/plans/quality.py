"""Data quality queries for missing values and referential integrity in the typed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starshelf.analytics import quality
from starshelf.jobs import cleaning
from starshelf.operators.profiling import distinct_counts, missing_counts
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each review and product column."""
    return _profile_tables(spark, data_dir, missing_counts)


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scalar column's exact distinct count and the frequency of its most common value."""
    return _profile_tables(spark, data_dir, distinct_counts)


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and count dangling product references in reviews and related-product lists."""
    return quality.reference_integrity(*load_products_and_reviews(spark, data_dir))


def dangling_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ASINs referenced by reviews but missing from the catalog."""
    return quality.dangling_review_keys(*load_products_and_reviews(spark, data_dir))


def dangling_related_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ASINs referenced by related-product lists but missing from the catalog, grouped by relation."""
    return quality.dangling_related_keys(load(spark, data_dir, "products"))


def review_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review's product is in the catalog and whether it is in any related-product list."""
    products, reviews = load_products_and_reviews(spark, data_dir)
    return quality.with_membership_flags(
        reviews.select("reviewer_id", "asin", "review_time"), products
    )


def review_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the valid reviews and return the outcome for every review.

    Duplicates and reviews with a missing key, unknown product or missing rating are quarantined.
    """
    outcomes = cleaning.clean_reviews(
        *load_products_and_reviews(spark, data_dir),
        resolve_output_dir(spark, output_dir)
    )
    return outcomes.select(
        "reviewer_id", "asin", "unix_review_time", "overall", "outcome"
    )


def catalog_link_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove dangling related-product links, then save the repaired catalog and the removed entries."""
    return cleaning.repair_links(
        load(spark, data_dir, "products"), resolve_output_dir(spark, output_dir)
    )


def _profile_tables(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reviews, products = (
        profile(load(spark, data_dir, name)).select(lit(name).alias("table_name"), "*")
        for name in ("reviews", "products")
    )
    return reviews.unionByName(products)
