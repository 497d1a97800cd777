"""Per-reviewer aggregates over a stream of reviews.

Key cardinality is too high to scan these tables on every micro-batch, so the running aggregates are kept in
Spark's state store. The aggregation logic is shared with the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starshelf.analytics import reviewers
from starshelf.sources.outputs import output_table
from starshelf.streaming.runner import start_upserts


def start_profiles(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``reviewer_profiles``."""
    return start_upserts(
        reviewers.build_reviewer_profiles(reviews),
        ["reviewer_id"],
        "reviewer_profiles",
        output_dir,
        interval,
    )


def read_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each reviewer's profile as of the last completed batch."""
    return output_table(spark, output_dir, "reviewer_profiles").read()


def start_latest_ratings(
    reviews: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``latest_ratings``. A late-arriving review never overwrites a newer one."""
    latest_df = reviewers.latest_ratings(reviews)
    return start_upserts(
        latest_df, ["reviewer_id", "asin"], "latest_ratings", output_dir, interval
    )


def read_latest_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest rating per reviewer and product as of the last completed batch."""
    return output_table(spark, output_dir, "latest_ratings").read()
