"""Check that every query with reference SQL returns the same rows as DuckDB."""

import importlib

import pytest

from starshelf.concurrency import run_concurrently
from starshelf.plans.registry import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SALTED_QUERIES = [
    "also_viewed_prices",
    "apply_fitted_features",
    "bias_adjusted_ratings",
    "catalog_link_repair",
    "category_imputed_prices",
    "correlation_matrix",
    "csv_validation",
    "dangling_related_keys",
    "dangling_review_keys",
    "link_shared_reviewers",
    "propagated_prices",
    "rating_baseline_rmse",
    "related_components",
    "related_edges",
    "related_neighbor_features",
    "related_pagerank",
    "repeated_reviews",
    "review_cleaning",
    "review_feature_table",
    "review_membership",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql(spark, data_folders, name):
    def check_dataset(dataset):
        assert_matches_sql(
            QUERIES[name](spark, data_folders[dataset]),
            REFERENCE_SQL[name],
            data_folders[dataset],
        )

    run_concurrently(spark, check_dataset, ["sf0.01", "awkward", "bare", "empty"])


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_salted_query_matches_sql(spark, data_folders, every_repeated_key_is_hot, name):
    data_dir = data_folders["awkward"]
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
