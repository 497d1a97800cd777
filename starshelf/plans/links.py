"""Queries over the related-product graph."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import links
from starshelf.jobs import features, summaries
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews


def related_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the related-product lists as an edge table with one row per link."""
    return features.store_related_edges(
        load(spark, data_dir, "products"), resolve_output_dir(spark, output_dir)
    )


def also_viewed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and mean price of each product's also-viewed list."""
    enriched = links.with_also_viewed_stats(load(spark, data_dir, "products"))
    return enriched.select("asin", "count_also_viewed", "mean_price_also_viewed")


def also_viewed_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics for the also-viewed features."""
    return summaries.also_viewed_stats(
        load(spark, data_dir, "products"), resolve_output_dir(spark, output_dir)
    )


def related_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, mean price and mean rating of each related-product list."""
    return links.compute_neighbor_features(*load_products_and_reviews(spark, data_dir))


def link_shared_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviewer overlap between the source and target of each also-viewed link."""
    return links.compute_reviewer_overlap(*load_products_and_reviews(spark, data_dir))


def category_link_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of links from each source category to each target category."""
    return links.build_category_link_matrix(load(spark, data_dir, "products"))


def related_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the related-product graph."""
    return links.components(load(spark, data_dir, "products"))


def related_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the also-viewed graph."""
    return links.compute_centrality(load(spark, data_dir, "products"))
