"""Tests that approximate queries stay within their error bounds relative to exact results."""

import math

import pytest
from pyspark.sql.functions import col, desc, floor, sqrt, when

from starshelf.analytics.reviewers import METRIC_COLUMNS
from starshelf.operators.distribution import QUARTILES, describe_approx
from starshelf.operators.sketches import approx_distinct, heavy_hitters
from starshelf.plans import prices, products, ratings, reviewers
from starshelf.plans.common_sql import PRODUCT_CTE
from starshelf.plans.reviewers_sql import REVIEWER_PROFILES
from tests.compare import assert_rows, connect


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_folders):
    return data_folders[request.param]


def fetch(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def assert_near_rank(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.001) * n))
    max_rank = min(n, math.ceil((quantile + 0.001) * n))
    assert estimate in sorted_values[min_rank - 1 : max_rank]


def assert_quartiles(row, values):
    assert (row["min"], row["max"]) == (min(values), max(values))
    for name, quantile in QUARTILES.items():
        assert_near_rank(row[name], values, quantile)


def test_approx_reviewer_summary(spark, data_dir):
    approx_df = reviewers.reviewer_summary_approx(spark, data_dir)
    assert_rows(
        approx_df.drop(*QUARTILES),
        reviewers.reviewer_summary(spark, data_dir).drop(*QUARTILES).collect(),
    )
    rows_by_metric = {row["measure"]: row for row in approx_df.collect()}
    for metric in METRIC_COLUMNS:
        values = fetch(
            data_dir,
            f"SELECT {metric} FROM ({REVIEWER_PROFILES}) WHERE {metric} IS NOT NULL",
        )
        assert_quartiles(rows_by_metric[metric], [value for (value,) in values])


def test_approx_category_price_quartiles(spark, data_dir):
    sql = f"WITH {PRODUCT_CTE} SELECT category, list(price) FROM product WHERE price IS NOT NULL GROUP BY ALL"
    exact = dict(fetch(data_dir, sql))
    rows = prices.category_price_quantiles_approx(spark, data_dir).collect()
    assert {row["category"]: row["n_prices"] for row in rows} == {
        category: len(exact[category]) for category in exact
    }
    for row in rows:
        assert_quartiles(row, exact[row["category"]])


def test_approx_median_price(spark, data_dir):
    exact = dict(fetch(data_dir, f"WITH {PRODUCT_CTE} SELECT asin, price FROM product"))
    median = prices.price_summary_approx(spark, data_dir).first()["median"]
    assert_near_rank(
        median, [price for price in exact.values() if price is not None], 0.5
    )
    expected = [
        (asin, price is None, median if price is None else price)
        for asin, price in exact.items()
    ]
    assert_rows(prices.imputed_prices_approx(spark, data_dir), expected)


def test_quantile_sketches_merge_across_many_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=40)
    assert_quartiles(describe_approx(df, "id").first(), range(300_000))


def test_approx_distinct_reviewers(spark, data_dir):
    sql = f"""WITH {PRODUCT_CTE} SELECT category, [count(*), count(DISTINCT reviewer_id), count(DISTINCT asin)]
              FROM reviews JOIN product USING (asin) GROUP BY category"""
    exact = dict(fetch(data_dir, sql))
    approx = {
        category: counts
        for category, *counts in products.distinct_reviewers_approx(
            spark, data_dir
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for category, counts in approx.items():
        assert counts[0] == exact[category][0] and counts == pytest.approx(
            exact[category], rel=0.05
        )


def test_approx_distinct_is_independent_of_order_duplicates_and_partitioning(spark):
    keys_df = spark.range(0, 200_000, numPartitions=1)
    variants = [
        keys_df,
        keys_df.sortWithinPartitions(desc("id")),
        keys_df.union(keys_df).repartition(7),
    ]
    (estimate,) = {df.agg(approx_distinct("id")).first()[0] for df in variants}
    assert estimate == pytest.approx(200_000, rel=0.03)


def assert_heavy_hitters(rows, exact, min_support):
    total = sum(exact.values())
    approx = {key: count for key, count, _ in rows}
    assert {row[2] for row in rows} == {total} and len(approx) == len(rows)
    assert {
        key for key, count in exact.items() if count >= min_support * total
    } <= approx.keys()
    for key, count in approx.items():
        assert (
            exact[key] >= min_support * total / 2
            and abs(count - exact[key]) <= min_support * total / 4
        )


def test_approx_frequent_products(spark, data_dir):
    exact = dict(
        fetch(
            data_dir,
            "SELECT asin, count(*) FROM reviews WHERE asin IS NOT NULL GROUP BY asin",
        )
    )
    assert_heavy_hitters(
        ratings.frequent_products_approx(spark, data_dir).collect(), exact, 0.001
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = when(col("id") % 3 == 0, -floor(sqrt(col("id") / 8))).otherwise(col("id"))
    df = spark.range(0, 600_000, numPartitions=6).select(
        key.cast("string").alias("key")
    )
    exact = dict(df.groupBy("key").count().collect())
    assert_heavy_hitters(heavy_hitters(df, "key", 0.001).collect(), exact, 0.001)


def test_empty_input_returns_no_rows(spark, data_folders):
    queries = [
        prices.category_price_quantiles_approx,
        prices.imputed_prices_approx,
        products.distinct_reviewers_approx,
        ratings.frequent_products_approx,
    ]
    assert [query(spark, data_folders["empty"]).collect() for query in queries] == [
        []
    ] * len(queries)
