"""Test queries against hand-calculated results on a synthetic dataset of five products and nine reviews."""

import json
import math
from collections import defaultdict

import pytest

from starshelf.plans.registry import all_queries
from tests.compare import assert_rows
from tests.samples import NAN, write_tables

QUERIES = all_queries()
# Start of the test split (inclusive), in Unix seconds.
T = 1_704_067_200.0

PRODUCTS = [
    (
        "A",
        10.0,
        [["Books"]],
        {"Books": 4, "Toys": 2},
        "unknown",
        {"also_viewed": [*"BBBDCZ", None]},
    ),
    ("B", 20.0, [[""]], {}, None, {"also_viewed": []}),
    ("C", NAN, [[]], None, "", {"also_viewed": ["A", "D"]}),
    ("D", 60.0, [["Toys"]], {"Toys": 6}, "Unknown", {"also_bought": ["A"]}),
    ("E", 30.0, [], {"Books": None}, "x", {"also_viewed": ["E"]}),
]
REVIEWS = [
    ("u1", "A", 5.0, 100.0, "2009"),
    ("u1", "A", 3.0, 200.0, "2012"),
    ("u2", "A", 1.0, 200.0, "2012"),
    ("u2", "D", 1.0, 50.0, "2012"),
    ("u2", "B", 2.0, T, "2024"),
    ("u1", "B", 4.0, T + 1, "2024"),
    (None, "A", 5.0, T, "2024"),
    ("u3", "C", None, 300.0, "2012"),
    ("u3", "Z", 1.0, 300.0, "2012"),
]

EXPECTED_SUMMARIES = {
    # Mean ratings are 3.5, 3 and 1. Rating counts are 4, 2, 0 and 1: C has only an unrated review, E has no reviews.
    "product_rating_stats": (5, 2.5, 1.75, 2, 1.75, 8.75 / 3, 1),
    # A produces two rows. The ranks are 4, 2 and 6. An empty name, empty path or missing path gives a null category.
    "category_rank_stats": (6, 4.0, 4.0, 3, 2, 2, 2),
    # Mean prices are 30, 35 and 30. Array lengths are 7, 0, 2 and 1.
    "also_viewed_stats": (5, 95 / 3, 25 / 3, 2, 2.5, 29 / 3, 1),
    # C's price is imputed with the mean (30) or lower median (20). A and B are titled "unknown" after imputation.
    "imputation_stats": (5, 30.0, 350.0, 0, 28.0, 370.0, 0, 2),
}
EXPECTED_TABLES = {
    "product_ratings": [
        ("A", 3.5, 4),
        ("B", 3.0, 2),
        ("C", None, 0),
        ("D", 1.0, 1),
        ("E", None, None),
    ],
    # This query counts the empty string as a category.
    "category_counts": [("", 1, 1), ("Books", 1, 2), ("Toys", 1, 3)],
    "product_category_ranks": [
        ("A", "Books", "Books", 4),
        ("A", "Books", "Toys", 2),
        ("B", None, None, None),
        ("C", None, None, None),
        ("D", "Toys", "Toys", 6),
        ("E", None, "Books", None),
    ],
    # Uses the first sales_rank entry, not the minimum rank.
    "product_first_rank": [
        ("A", "Books", "Books", 4),
        ("B", "", None, None),
        ("C", None, None, None),
        ("D", "Toys", "Toys", 6),
        ("E", None, "Books", None),
    ],
    # B counts three times in A's mean. Unpriced, unmatched and null entries only contribute to the array length.
    "also_viewed_prices": [
        ("A", 7, 30.0),
        ("B", 0, None),
        ("C", 2, 35.0),
        ("D", None, None),
        ("E", 1, 30.0),
    ],
    "imputed_products": [
        ("A", False, 10.0, 10.0, "unknown"),
        ("B", False, 20.0, 20.0, "unknown"),
        ("C", True, 30.0, 20.0, ""),
        ("D", False, 60.0, 60.0, "Unknown"),
        ("E", False, 30.0, 30.0, "x"),
    ],
    "propagated_prices": [
        ("A", 10.0, 0),
        ("B", 20.0, 0),
        ("C", 35.0, 1),
        ("D", 60.0, 0),
        ("E", 30.0, 0),
    ],
    "reviewer_cohorts": [
        (2009, 2009, 1, 1, 5.0, 1.0),
        (2009, 2012, 1, 1, 3.0, 1.0),
        (2009, 2024, 1, 1, 4.0, 1.0),
        (2012, 2012, 2, 4, 1.0, 1.0),
        (2012, 2024, 1, 1, 2.0, 0.5),
    ],
    # Test set ratings are 2, 4 and 5. Training means are 2.5 overall, 3 for A, 4 for u1 and 1 for u2.
    "rating_baseline_rmse": [
        ("global_mean", 3, 0, math.sqrt((0.25 + 2.25 + 6.25) / 3)),
        ("product_mean", 3, 2, math.sqrt((0.25 + 2.25 + 4) / 3)),
        ("reviewer_mean", 3, 1, math.sqrt((1 + 0 + 6.25) / 3)),
    ],
    "link_shared_reviewers": [
        ("A", "B", 2, 2, 2, 1.0),
        ("A", "C", 2, 1, 0, 0.0),
        ("A", "D", 2, 1, 1, 0.5),
        ("C", "A", 1, 2, 0, 0.0),
        ("C", "D", 1, 1, 0, 0.0),
    ],
    # The two reviews at timestamp 200 are excluded from each other's point-in-time features.
    "review_feature_table": [
        ("u1", "A", 100.0, 5.0, 10.0, "Books", 0, None, 0, None),
        ("u1", "A", 200.0, 3.0, 10.0, "Books", 1, 5.0, 1, 5.0),
        ("u2", "A", 200.0, 1.0, 10.0, "Books", 1, 5.0, 1, 1.0),
        ("u2", "D", 50.0, 1.0, 60.0, "Toys", 0, None, 0, None),
        ("u2", "B", T, 2.0, 20.0, None, 0, None, 2, 1.0),
        ("u1", "B", T + 1, 4.0, 20.0, None, 1, 2.0, 2, 4.0),
        (None, "A", T, 5.0, 10.0, "Books", 3, 3.0, 0, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    product_columns = "asin", "price", "categories", "sales_rank", "title", "related"
    review_columns = "reviewer_id", "asin", "overall", "unix_review_time", "review_time"
    tables = {
        "products": [dict(zip(product_columns, row)) for row in PRODUCTS],
        "reviews": [dict(zip(review_columns, row)) for row in REVIEWS],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED_SUMMARIES)
def test_summary_and_json_output_match_expected(spark, data_dir, tmp_path, name):
    summary_df = QUERIES[name](spark, data_dir, tmp_path)
    assert_rows(summary_df, [EXPECTED_SUMMARIES[name]])
    (saved,) = json.loads((tmp_path / f"{name}.json").read_text())
    assert saved == pytest.approx(
        dict(zip(summary_df.columns, EXPECTED_SUMMARIES[name]))
    )


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_table_matches_expected(spark, data_dir, name):
    assert_rows(QUERIES[name](spark, data_dir), EXPECTED_TABLES[name])


def test_bias_adjusted_ratings_match_reference_implementation(spark, data_dir):
    ratings = [review[:3] for review in REVIEWS if None not in review]
    global_mean = 17 / 7
    bias = defaultdict(float)
    for _ in range(10):
        for key_idx, fixed_idx in ((1, 0), (0, 1)):
            for key in {row[key_idx] for row in ratings}:
                residuals = [
                    row[2] - global_mean - bias[row[fixed_idx]]
                    for row in ratings
                    if row[key_idx] == key
                ]
                bias[key] = sum(residuals) / (len(residuals) + 5)
    unadjusted = [("A", 3, 3.0), ("B", 2, 3.0), ("D", 1, 1.0), ("Z", 1, 1.0)]
    assert_rows(
        QUERIES["bias_adjusted_ratings"](spark, data_dir),
        [(*row, global_mean + bias[row[0]]) for row in unadjusted],
    )
