"""Price distributions, price-rating correlations and missing price imputation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, when

from starshelf.functions.catalog import ALSO_VIEWED, related_list, top_category
from starshelf.functions.missing import nan_to_null
from starshelf.functions.numbers import snap_to_zero
from starshelf.functions.reviews import helpful_votes, total_votes
from starshelf.operators.correlation import correlation, correlation_matrix
from starshelf.operators.distribution import (
    MEDIAN,
    compute_mean_and_median,
    describe,
    describe_approx,
)
from starshelf.operators.propagation import propagate_means
from starshelf.operators.skew import skew_join

CORRELATION_TOLERANCE = 1e-9


def select_price_and_category(products: DataFrame) -> DataFrame:
    """Select each product's ``asin``, price and category, normalizing missing values to null."""
    return products.select(
        "asin", nan_to_null("price").alias("price"), top_category().alias("category")
    )


def compute_catalog_overview(products: DataFrame) -> DataFrame:
    """Compute the product count and mean price."""
    return products.agg(
        count("*").alias("count_total"), avg(nan_to_null("price")).alias("mean_price")
    )


def summary(products: DataFrame, approx: bool = False) -> DataFrame:
    """Compute the count, mean, standard deviation, median and range of prices, counting each product once."""
    return _as_price_summary(
        (describe_approx if approx else describe)(products, "price", quantiles=MEDIAN)
    )


def summarize_review_weighted_prices(
    products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the same statistics as :func:`summary`, weighting each price by its product's review count."""
    weighted_prices = products.select("asin", "price").join(
        reviews.groupBy("asin").count(), "asin"
    )
    return _as_price_summary(
        describe(weighted_prices, "price", quantiles=MEDIAN, weight="count")
    )


def compute_category_quartiles(products: DataFrame) -> DataFrame:
    """Compute the exact count and range and the approximate quartiles of prices per category."""
    price_stats = describe_approx(
        select_price_and_category(products).dropna(subset="price"),
        "price",
        ["category"],
    )
    return price_stats.drop("mean", "std").withColumnRenamed("count", "n_prices")


def compute_rating_correlation(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between price and rating, with one observation per review."""
    return correlation(
        _join_ratings_to_prices(products.select("asin", "price"), reviews),
        "price",
        "overall",
    )


def compute_rating_correlation_by_category(
    products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between price and rating within each category."""
    correlations = correlation(
        _join_ratings_to_prices(select_price_and_category(products), reviews),
        "price",
        "overall",
        ["category"],
    )
    return correlations.withColumn(
        "correlation", snap_to_zero(col("correlation"), CORRELATION_TOLERANCE)
    )


def compute_review_correlation_matrix(
    products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the correlation matrix of price, rating, review time, helpful votes and total votes."""
    review_features = reviews.select(
        "asin",
        "overall",
        "unix_review_time",
        helpful_votes("helpful").alias("helpful_votes"),
        total_votes("helpful").alias("total_votes"),
    )
    joined = skew_join(review_features, products.select("asin", "price"), "asin").drop(
        "asin"
    )
    return correlation_matrix(joined, joined.columns)


def impute_prices_from_category(products: DataFrame) -> DataFrame:
    """Impute missing prices with the category's lower median, falling back to that of the whole catalog."""
    prices = select_price_and_category(products)
    category_medians = compute_mean_and_median(
        prices.dropna(), "price", ["category"]
    ).select("category", "median")
    catalog_median = compute_mean_and_median(prices, "price").select("median").scalar()
    price_source = when(col("price").isNotNull(), "own").when(
        col("median").isNotNull(), "category"
    )
    return skew_join(prices, category_medians, "category", "left").select(
        "asin",
        "category",
        coalesce("price", "median", catalog_median).alias("imputed_price"),
        price_source.otherwise("catalog").alias("price_source"),
    )


def impute_prices_from_related(
    products: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Impute missing prices with the mean price of related products, including previously imputed prices.

    ``fill_round`` is the number of hops to an observed price, or 0 if the product has its own. Both
    ``fill_round`` and ``filled_price`` are null if no observed price is reachable.
    """
    prices = products.select(
        col("asin").alias("node"), nan_to_null("price").alias("value"), "related"
    )
    seeds = prices.filter(col("value").isNotNull()).select("node", "value")
    unpriced = prices.filter(col("value").isNull())
    edges = unpriced.select(
        col("node").alias("source"), explode(related_list(relation)).alias("target")
    )
    imputed = unpriced.select("node").join(
        propagate_means(seeds, edges.dropna()), "node", "left"
    )
    return (
        seeds.withColumn("wave", lit(0))
        .unionByName(imputed)
        .toDF("asin", "filled_price", "fill_round")
    )


def _as_price_summary(price_stats: DataFrame) -> DataFrame:
    return price_stats.select(
        col("count").alias("n_prices"), "mean", "std", "median", "min", "max"
    )


def _join_ratings_to_prices(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join ratings to product columns, first dropping rows with missing values from both sides."""
    return skew_join(
        reviews.select("asin", "overall").dropna(), products.dropna(), "asin"
    )
