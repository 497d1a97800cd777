"""Check that streaming jobs produce exact results after a restart, a batch replay and late-arriving files.

All CSV records, including the malformed ones, are synthetic.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from starshelf.analytics import ratings
from starshelf.analytics.prices import select_price_and_category
from starshelf.analytics.reviewers import build_reviewer_profiles
from starshelf.jobs.training import load_forest
from starshelf.models.forest import score
from starshelf.sources.exports import REVIEW_EXPORT
from starshelf.sources.outputs import output_table
from starshelf.sources.schemas import REVIEWS_SCHEMA
from starshelf.sources.scratch import materialize
from starshelf.streaming import catalog, ingest, reviewers, scoring
from starshelf.streaming.runner import stream_table
from tests import samples
from tests.compare import assert_rows

TABLES = samples.make_edge_case_tables()


class StreamHarness:
    """Manage the input and output directories of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.out = base_dir / "out"
        self.inbox.mkdir()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
        commits_dir = self.out / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()

    def run(self, name, rows, start):
        """Stream the rows in three files, simulating a crash after the second."""
        for file_indices in ([0, 1], [2]):
            for n in file_indices:
                pq.write_table(
                    samples.arrow_table(name, rows[n::3]), self.inbox / f"{n}.parquet"
                )
            start(
                stream_table(self.spark, self.inbox, name, files_per_batch=1)
            ).awaitTermination()
            self.forget_last_commit()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def products(spark):
    return samples.table(spark, "products", TABLES["products"])


@pytest.fixture
def reviews(spark):
    return samples.table(spark, "reviews", TABLES["reviews"])


def present(value):
    return value is not None and value == value


def get_review_date(review):
    timestamp = review["unix_review_time"]
    return (
        date(1970, 1, 1) + timedelta(math.floor(timestamp / 86400))
        if present(timestamp)
        else None
    )


def test_reviewer_profiles(spark, feed, reviews):
    original_conf = spark.conf.getAll
    feed.run(
        "reviews",
        TABLES["reviews"],
        lambda stream: reviewers.start_profiles(stream, feed.out),
    )
    assert_rows(
        reviewers.read_profiles(spark, feed.out),
        build_reviewer_profiles(reviews).collect(),
    )
    assert spark.conf.getAll == original_conf


def test_latest_ratings(spark, feed):
    feed.run(
        "reviews",
        TABLES["reviews"],
        lambda stream: reviewers.start_latest_ratings(stream, feed.out),
    )
    ratings_by_key = defaultdict(list)
    for review in TABLES["reviews"]:
        values = [
            review[name]
            for name in ("reviewer_id", "asin", "unix_review_time", "overall")
        ]
        if all(map(present, values)):
            ratings_by_key[tuple(values[:2])].append(values)
    assert_rows(
        reviewers.read_latest_ratings(spark, feed.out),
        map(max, ratings_by_key.values()),
    )


def test_product_ratings_and_quarantined_reviews(spark, feed, products, reviews):
    feed.run(
        "reviews",
        TABLES["reviews"],
        lambda stream: catalog.start_product_ratings(stream, products, feed.out),
    )
    expected = ratings.with_rating_stats(
        select_price_and_category(products).drop("price"), reviews
    )
    assert_rows(
        catalog.read_product_ratings(spark, feed.out),
        expected.dropna(subset="count_rating").collect(),
    )
    known_asins = {product["asin"] for product in TABLES["products"]}
    unmatched_rows = [
        (row["asin"], row["review_text"])
        for row in TABLES["reviews"]
        if row["asin"] not in known_asins
    ]
    assert_rows(
        output_table(spark, feed.out, "quarantine")
        .read()
        .select("asin", "review_text"),
        unmatched_rows,
    )


def test_small_batch_join_does_not_shuffle_large_catalog(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    session.conf.set("spark.sql.adaptive.enabled", False)
    products = session.range(200_000).selectExpr(
        "CAST(id AS string) AS asin", "array(array('Toys')) AS categories"
    )
    batch_df = session.range(7, 8).selectExpr("CAST(id AS string) AS asin")
    enriched_df = catalog._enrich_with_catalog(
        batch_df, catalog._stored_catalog(products), materialize
    )
    assert_rows(enriched_df, [("7", "Toys", True)])
    plan = enriched_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[asin#\d+,category", plan).start()
    ]
    assert (
        "Exchange" not in plan_above_scan[plan_above_scan.rindex("BroadcastHashJoin") :]
    )


def test_monthly_ratings(spark, feed, products):
    feed.run(
        "reviews",
        TABLES["reviews"],
        lambda stream: catalog.start_monthly_ratings(stream, products, feed.out),
    )
    categories = dict(select_price_and_category(products).drop("price").collect())
    monthly_ratings = defaultdict(list)
    for review in TABLES["reviews"]:
        if categories.get(review["asin"]) and get_review_date(review):
            monthly_ratings[
                categories[review["asin"]], get_review_date(review).replace(day=1)
            ].append(review["overall"])
    expected = []
    for key, group_ratings in monthly_ratings.items():
        valid_ratings = list(filter(present, group_ratings))
        expected.append(
            (
                *key,
                len(group_ratings),
                sum(valid_ratings) / len(valid_ratings) if valid_ratings else None,
            )
        )
    assert_rows(catalog.read_monthly_ratings(spark, feed.out), expected)


def test_review_quality(spark, feed, products):
    feed.run(
        "reviews",
        TABLES["reviews"],
        lambda stream: catalog.start_review_quality(stream, products, feed.out),
    )
    known_asins = {None, *[product["asin"] for product in TABLES["products"]]}
    daily_counts = defaultdict(Counter)
    for review in TABLES["reviews"]:
        quality_flags = [
            True,
            review["reviewer_id"] is None,
            review["asin"] is None,
            not present(review["overall"]),
            review["asin"] not in known_asins,
            review["helpful"] not in ("[2, 3]", "[ 7 ,1 ]", "[999999999,999999999]"),
        ]
        daily_counts[get_review_date(review)].update(
            dict(enumerate(map(int, quality_flags)))
        )
    assert_rows(
        catalog.read_review_quality(spark, feed.out),
        [(day, *counts.values()) for day, counts in daily_counts.items()],
    )


def test_scoring_reuses_saved_model_after_restart(spark, feed):
    rows = samples.make_examples(30, seed=1) + samples.INVALID_EXAMPLES
    # The restarted job gets no training data, so it must load the saved model.
    train_inputs = iter(
        [
            samples.table(
                spark, "ml_features_train", samples.make_examples(200, seed=0)
            ),
            None,
        ]
    )
    feed.run(
        "ml_features_test",
        rows,
        lambda stream: scoring.start_scoring(stream, next(train_inputs), feed.out),
    )
    expected = score(
        samples.table(spark, "ml_features_test", rows), load_forest(spark, feed.out)
    )
    predictions = scoring.read_predictions(spark, feed.out)
    assert_rows(
        predictions, expected.select("row_id", "scored", "prediction").collect()
    )
    assert predictions.agg(count("prediction")).first()[0] == 32


def test_csv_ingest(spark, feed):
    record = samples.review_record(
        asin="007", helpful="[1,", review_text='a "b",\nc', overall="4"
    )
    for n, malformed_record in enumerate(["too,few", '"cut\nshort"']):
        samples.write_csv(
            feed.inbox / f"{n}.csv",
            REVIEW_EXPORT.header,
            [record, malformed_record, record],
        )
        ingest.start_review_ingest(spark, feed.inbox, feed.out).awaitTermination()
        feed.forget_last_commit()
    ingested_df = ingest.read_reviews(spark, feed.out)
    assert ingested_df.schema == REVIEWS_SCHEMA
    assert_rows(
        ingested_df, [(None, "007", None, None, 'a "b",\nc', 4.0, None, None, None)] * 4
    )
    assert_rows(
        ingest.read_quarantine(spark, feed.out), [("too,few",), ('"cut\nshort"',)]
    )
