"""Product rating statistics. Reviews are aggregated per product before any join to avoid skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from starshelf.functions.catalog import top_category
from starshelf.functions.missing import nan_to_null
from starshelf.operators.offsets import compute_bias_adjusted_means
from starshelf.operators.ranking import top_k

STAR_RATINGS = (1, 2, 3, 4, 5)


def rating_aggregates() -> list[Column]:
    """Build ``count_rating`` and ``rating_sum`` over non-missing ratings. Both are additive across batches."""
    rating = nan_to_null("overall")
    return [count(rating).alias("count_rating"), F.sum(rating).alias("rating_sum")]


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the rating count and sum for each non-null ``asin``."""
    return (
        reviews.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(*rating_aggregates())
    )


def mean_rating() -> Column:
    """Derive the mean rating from the ``rating_sum`` and ``count_rating`` columns."""
    return try_divide("rating_sum", "count_rating").alias("mean_rating")


def with_rating_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``mean_rating`` and ``count_rating``. Both are null, not 0, for a product without reviews."""
    joined = products.join(aggregate_ratings(reviews), "asin", "left")
    return joined.select(*products.columns, mean_rating(), "count_rating")


def count_ratings_by_star(reviews: DataFrame) -> DataFrame:
    """Count reviews, ratings and occurrences of each whole-star rating per ``asin``."""
    rating = nan_to_null("overall")
    return (
        reviews.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            count("*").alias("n_reviews"),
            count(rating).alias("n_ratings"),
            *[
                count_if(rating == stars).alias(f"stars_{stars}")
                for stars in STAR_RATINGS
            ],
        )
    )


def get_top_rated_products(
    products: DataFrame, reviews: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the ``k`` highest-rated products per category, among those with at least ``min_ratings`` ratings."""
    product_ratings = with_rating_stats(
        products.select("asin", top_category().alias("category")), reviews
    )
    candidates = product_ratings.filter(
        col("category").isNotNull() & (col("count_rating") >= min_ratings)
    )
    top_products = top_k(
        candidates, ["category"], [desc("mean_rating"), desc("count_rating"), "asin"], k
    )
    return top_products.select(
        "category", "rank", "asin", "mean_rating", "count_rating"
    )


def compute_bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Compute each product's raw mean rating and its rating adjusted for reviewer bias."""
    means = compute_bias_adjusted_means(
        reviews, "asin", "reviewer_id", "overall", iterations, shrinkage
    )
    return means.toDF("asin", "count_rating", "mean_rating", "adjusted_rating")
