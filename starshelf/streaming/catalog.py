"""Incremental aggregates over a review stream joined to a static product catalog.

A stream-static join cannot be salted or re-planned, so all reviews for a hot key would go to one task.
These jobs pre-aggregate each micro-batch by product, look up those products, and upsert into the running totals.
The catalog's keys and categories are written once at job start, and each batch reads only the keys it references.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from starshelf.analytics.ratings import (
    mean_rating,
    rating_aggregates,
    aggregate_ratings,
)
from starshelf.functions.catalog import top_category
from starshelf.functions.missing import nan_to_null
from starshelf.functions.reviews import is_vote_pair, utc_date
from starshelf.operators.skew import skew_join
from starshelf.sources.outputs import StoredTable, output_table
from starshelf.sources.scratch import create_scratch_dir, temporary_tables
from starshelf.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class _AggregateTable:
    """An output table of running totals per key."""

    name: str
    keys: tuple[str, ...]
    sums: tuple[str, ...]

    def summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.sums]
        )

    def add_sums(self, batch_totals: DataFrame, output_dir: str, batch_id: int) -> None:
        output_table(batch_totals.sparkSession, output_dir, self.name).upsert(
            batch_totals, self.keys, batch_id, self.summed
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return output_table(spark, output_dir, self.name).read()


_PRODUCT_TOTALS = _AggregateTable(
    "product_ratings", ("asin", "category"), ("count_rating", "rating_sum")
)
_MONTHLY_TOTALS = _AggregateTable(
    "monthly_ratings",
    ("category", "month_start"),
    ("n_reviews", "count_rating", "rating_sum"),
)
_DAILY_TOTALS = _AggregateTable(
    "review_quality",
    ("review_day",),
    (
        "n_reviews",
        "n_no_reviewer",
        "n_no_asin",
        "n_no_rating",
        "n_dangling",
        "n_bad_votes",
    ),
)


def start_product_ratings(
    reviews: DataFrame,
    products: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``product_ratings``. Reviews with no matching product go to ``quarantine``."""
    catalog = _stored_catalog(products)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine = output_table(batch_df.sparkSession, output_dir, "quarantine")
        with temporary_tables(batch_df.sparkSession) as materialize:
            product_totals = materialize(
                _enrich_with_catalog(aggregate_ratings(batch_df), catalog, materialize)
            )
            # Materialize the unmatched keys so that a small set is broadcast, avoiding a shuffle of the review text.
            unmatched_keys = materialize(
                product_totals.filter(~col("known")).select("asin", "known")
            )
            unmatched_reviews = skew_join(
                batch_df, unmatched_keys, "asin", "left"
            ).filter(col("asin").isNull() | ~col("known"))
            quarantine.append(unmatched_reviews.select(*batch_df.columns), batch_id)
            _PRODUCT_TOTALS.add_sums(
                product_totals.filter("known").drop("known"), output_dir, batch_id
            )

    return start_foreach_batch(reviews, process_batch, output_dir, interval)


def read_product_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the category, mean rating and rating count of every product reviewed so far."""
    return _PRODUCT_TOTALS.read(spark, output_dir).select(
        "asin", "category", mean_rating(), "count_rating"
    )


def start_monthly_ratings(
    reviews: DataFrame,
    products: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``monthly_ratings`` by UTC month. Late reviews update their event-time month."""
    month = trunc(utc_date("unix_review_time"), "month").alias("month_start")
    reviews_with_month = reviews.select("asin", month, "overall").dropna(
        subset=["asin", "month_start"]
    )
    aggregates = [count("*").alias("n_reviews"), *rating_aggregates()]
    catalog = _stored_catalog(products)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession) as materialize:
            product_totals = _enrich_with_catalog(
                batch_df.groupBy("asin", "month_start").agg(*aggregates),
                catalog,
                materialize,
            )
            monthly_totals = materialize(
                _MONTHLY_TOTALS.summed(product_totals.dropna(subset="category"))
            )
            _MONTHLY_TOTALS.add_sums(monthly_totals, output_dir, batch_id)

    return start_foreach_batch(reviews_with_month, process_batch, output_dir, interval)


def read_monthly_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the review count and mean rating for each category and month."""
    return _MONTHLY_TOTALS.read(spark, output_dir).select(
        "category", "month_start", "n_reviews", mean_rating()
    )


def start_review_quality(
    reviews: DataFrame,
    products: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``review_quality``: missing, invalid and unmatched values per UTC review date."""
    quality_checks = {
        "n_no_reviewer": col("reviewer_id").isNull(),
        "n_no_asin": col("asin").isNull(),
        "n_no_rating": nan_to_null("overall").isNull(),
        "n_bad_votes": ~is_vote_pair("helpful"),
    }
    flagged_reviews = reviews.withColumns(quality_checks).select(
        "asin", utc_date("unix_review_time").alias("review_day"), *quality_checks
    )
    aggregates = [
        count("*").alias("n_reviews"),
        *[count_if(name).alias(name) for name in quality_checks],
    ]
    n_unmatched = when(col("known"), 0).otherwise(col("n_reviews") - col("n_no_asin"))
    catalog = _stored_catalog(products)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession) as materialize:
            product_totals = _enrich_with_catalog(
                batch_df.groupBy("asin", "review_day").agg(*aggregates),
                catalog,
                materialize,
            )
            daily_totals = materialize(
                _DAILY_TOTALS.summed(
                    product_totals.withColumn("n_dangling", n_unmatched)
                )
            )
            _DAILY_TOTALS.add_sums(daily_totals, output_dir, batch_id)

    return start_foreach_batch(flagged_reviews, process_batch, output_dir, interval)


def read_review_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return data quality counts per review date. Reviews with no timestamp are grouped under a null date."""
    return _DAILY_TOTALS.read(spark, output_dir)


def _stored_catalog(products: DataFrame) -> StoredTable:
    catalog = StoredTable(
        products.sparkSession, create_scratch_dir(products.sparkSession, "catalog")
    )
    catalog.replace(
        products.select(
            "asin", top_category().alias("category"), lit(True).alias("known")
        ),
        ["asin"],
    )
    return catalog


def _enrich_with_catalog(
    product_totals: DataFrame,
    catalog: StoredTable,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join the catalog on ``asin``, adding the ``known`` match flag and the product's ``category``."""
    materialized_df = materialize(product_totals)
    return materialized_df.join(
        catalog.lookup(materialized_df, ["asin"]), "asin", "left"
    ).fillna({"known": False})
