"""Tests for physical plan properties that queries need to scale to very large inputs."""

import re

import pytest

from starshelf.plans.registry import all_queries

QUERIES = all_queries()
# These queries trigger no Spark jobs until an action is called, so their plans show all of their work.
LAZY_QUERIES = [
    "also_viewed_prices",
    "category_counts",
    "category_imputed_prices",
    "category_link_matrix",
    "category_profile",
    "category_tree_counts",
    "correlation_matrix",
    "csv_type_inference",
    "dangling_related_keys",
    "price_rating_correlation",
    "product_literal_values",
    "rating_baseline_rmse",
    "reference_integrity",
    "related_neighbor_features",
    "review_membership",
    "reviewed_price_summary",
    "reviewer_cohorts",
    "reviewer_summary",
    "title_vocabulary",
]


@pytest.fixture
def plan_of(spark, data_folders, capsys):
    def explain(name):
        QUERIES[name](spark, data_folders["sf0.01"]).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_joins_python_udfs_or_unbounded_aggregates(plan_of, name):
    forbidden_pattern = r"CartesianProduct|NestedLoop|EvalPython|InArrow|collect_list|collect_set|\bpercentile\("
    assert not re.search(forbidden_pattern, plan_of(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("reviewer_profiles", {"reviewer_id helpful overall review_time"}),
        ("product_ratings", {"asin", "asin overall"}),
        ("price_summary", {"price"}),
        ("also_viewed_prices", {"asin related", "asin price"}),
        ("reference_integrity", {"asin", "related"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert {" ".join(re.findall(r"(\w+):", schema)) for schema in schemas} == columns


def test_product_lookup_pushes_down_filter(plan_of):
    assert re.search(r"PushedFilters: .*EqualTo\(asin,", plan_of("product_lookup"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("product_category_ranks", 0),
        ("product_preview", 0),
        ("reviewer_profiles", 1),
        ("title_vocabulary", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == shuffles


def test_top_products_are_limited_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_products_per_category")
