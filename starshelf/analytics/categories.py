"""Flatten product categories and sales ranks, and aggregate metrics by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    lit,
    try_divide,
)

from starshelf.analytics.ratings import aggregate_ratings
from starshelf.functions.catalog import (
    category_nodes,
    first_category,
    first_key,
    first_value,
    top_category,
)
from starshelf.functions.missing import nan_to_null
from starshelf.operators.distribution import MEDIAN, describe
from starshelf.operators.ranking import value_counts
from starshelf.operators.sketches import approx_distinct
from starshelf.operators.skew import skew_join


def explode_sales_ranks(products: DataFrame) -> DataFrame:
    """Return one row per sales-rank entry, with the product's category. Products with no entries keep one row."""
    entry = explode_outer("sales_rank").alias("best_sales_category", "best_sales_rank")
    return products.select("asin", top_category().alias("category"), entry)


def with_first_sales_rank(products: DataFrame) -> DataFrame:
    """Add the first stored sales-rank entry, which is not necessarily the lowest rank."""
    return products.withColumns(
        {
            "best_sales_category": first_key("sales_rank"),
            "best_sales_rank": first_value("sales_rank"),
        }
    )


def get_first_sales_ranks(products: DataFrame) -> DataFrame:
    """Return exactly one row per product, with its first category name (even if empty) and first sales rank."""
    ranked = with_first_sales_rank(products)
    return ranked.select(
        "asin",
        first_category().alias("first_category"),
        "best_sales_category",
        "best_sales_rank",
    )


def counts(products: DataFrame) -> DataFrame:
    """Count products by first category name, including the empty string, and rank by descending count."""
    ranked = value_counts(
        products.select(first_category().alias("category")), "category"
    )
    return ranked.select(
        "category", col("count").alias("n_products"), col("rank").cast("int")
    )


def summarize_category_hierarchy(products: DataFrame) -> DataFrame:
    """Compute the product count and mean price under each node of the category hierarchy.

    Nodes are deduplicated within each product row, which avoids the extra shuffle of a distinct count.
    """
    nodes = products.select(
        nan_to_null("price").alias("price"), inline(category_nodes())
    )
    return nodes.groupBy("depth", "path").agg(
        count("*").alias("n_products"), avg("price").alias("mean_price")
    )


def profile(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Profile product counts, missing values, prices and ratings by category, including the null category."""
    product_attributes = products.select(
        "asin",
        top_category().alias("category"),
        nan_to_null("price").alias("price"),
        col("title").isNull().alias("untitled"),
    )
    category_stats = (
        product_attributes.join(aggregate_ratings(reviews), "asin", "left")
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            (100 * avg(col("price").isNull().cast("int"))).alias("pct_missing_price"),
            (100 * avg(col("untitled").cast("int"))).alias("pct_missing_title"),
            avg("price").alias("mean_price"),
            coalesce(F.sum("count_rating"), lit(0)).alias("n_ratings"),
            try_divide(F.sum("rating_sum"), F.sum("count_rating")).alias("mean_rating"),
        )
    )
    medians = describe(product_attributes, "price", ["category"], MEDIAN).select(
        col("category").alias("group"), "median"
    )
    return category_stats.join(
        medians, col("category").eqNullSafe(col("group"))
    ).select(
        "category",
        "n_products",
        "pct_missing_price",
        "pct_missing_title",
        "mean_price",
        col("median").alias("median_price"),
        "n_ratings",
        "mean_rating",
    )


def summarize_category_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the exact review count and approximate distinct reviewer and product counts per category."""
    product_categories = products.select("asin", top_category().alias("category"))
    return (
        skew_join(reviews.select("asin", "reviewer_id"), product_categories, "asin")
        .groupBy("category")
        .agg(
            count("*").alias("n_reviews"),
            approx_distinct("reviewer_id").alias("approx_reviewers"),
            approx_distinct("asin").alias("approx_products"),
        )
    )
