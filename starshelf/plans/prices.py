"""Queries for price statistics, correlations and imputation."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import prices
from starshelf.jobs import summaries
from starshelf.models.fills import Fills
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load, load_products_and_reviews


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count and mean price."""
    return prices.compute_catalog_overview(load(spark, data_dir, "products"))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact median and range of catalog prices."""
    return prices.summary(load(spark, data_dir, "products"))


def price_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price summary in a single aggregation, using an approximate median."""
    return prices.summary(load(spark, data_dir, "products"), approx=True)


def reviewed_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price summary weighted by review count."""
    return prices.summarize_review_weighted_prices(
        *load_products_and_reviews(spark, data_dir)
    )


def category_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range and approximate quartiles for each category."""
    return prices.compute_category_quartiles(load(spark, data_dir, "products"))


def price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between price and rating over all reviews."""
    return prices.compute_rating_correlation(
        *load_products_and_reviews(spark, data_dir)
    )


def category_price_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between price and rating within each category."""
    return prices.compute_rating_correlation_by_category(
        *load_products_and_reviews(spark, data_dir)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for price, rating, review time and vote counts."""
    return prices.compute_review_correlation_matrix(
        *load_products_and_reviews(spark, data_dir)
    )


def imputed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with both the mean and the median, and missing titles with a constant."""
    products = load(spark, data_dir, "products").select("asin", "price", "title")
    return Fills.fit(products).transform(products).drop("price", "title")


def imputed_prices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the approximate median."""
    products = load(spark, data_dir, "products")
    imputed = Fills.fit(products, approx=True).transform(products)
    return imputed.select("asin", "price_missing", "median_imputed_price")


def imputation_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save summary statistics for the imputed prices and titles."""
    return summaries.imputation_stats(
        load(spark, data_dir, "products"), resolve_output_dir(spark, output_dir)
    )


def category_imputed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the category median, falling back to the catalog median."""
    return prices.impute_prices_from_category(load(spark, data_dir, "products"))


def propagated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices by propagating known prices transitively through the also-viewed graph."""
    return prices.impute_prices_from_related(load(spark, data_dir, "products"))
