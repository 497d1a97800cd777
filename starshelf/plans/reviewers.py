"""Reviewer queries."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import reviewers
from starshelf.sources.tables import load


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewer's review count, mean rating, first review year and vote totals."""
    return reviewers.build_reviewer_profiles(load(spark, data_dir, "reviews"))


def reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each reviewer profile measure, with exact quartiles."""
    return reviewers.summary(load(spark, data_dir, "reviews"))


def reviewer_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer summary with approximate quartiles from a sketch."""
    return reviewers.summary(load(spark, data_dir, "reviews"), approx=True)


def reviewer_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reviewer's first review year as derived from the Unix timestamp and from the date string."""
    return reviewers.compare_first_review_years(load(spark, data_dir, "reviews"))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, review volume and ratings for reviewer cohorts defined by first review year."""
    return reviewers.compute_cohort_activity(load(spark, data_dir, "reviews"))


def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewer-product pairs with multiple reviews, distinguishing duplicates from distinct versions."""
    return reviewers.repeated_reviews(load(spark, data_dir, "reviews"))
