"""Referential integrity checks of reviews and related-product lists against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from starshelf.analytics.links import build_target_lookup, explode_related_lists
from starshelf.functions.catalog import all_related
from starshelf.operators.integrity import summarize_dangling_references, mark_members
from starshelf.operators.skew import skew_join


def reference_integrity(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count total and dangling foreign keys in reviews and related lists. ``link`` identifies the source."""
    review_summary, related_summary = (
        summarize_dangling_references(references, products, "asin").select(
            lit(source).alias("link"), "*"
        )
        for source, references in (
            ("reviews", reviews),
            ("related", _explode_related_keys(products)),
        )
    )
    return review_summary.unionByName(related_summary)


def dangling_review_keys(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviewed ASINs missing from the catalog, with their review and distinct reviewer counts."""
    references = reviews.select("asin", "reviewer_id").filter(col("asin").isNotNull())
    dangling = skew_join(references, products.select("asin"), "asin", "left_anti")
    return dangling.groupBy("asin").agg(
        count("*").alias("n_reviews"),
        count_distinct("reviewer_id").alias("n_reviewers"),
    )


def dangling_related_keys(products: DataFrame) -> DataFrame:
    """Return dangling targets per relation, with entry and product counts and the smallest referencing ASIN."""
    edges = explode_related_lists(products, "asin").select(
        "asin", "relation", explode("targets").alias("target")
    )
    dangling = skew_join(
        edges.dropna(subset="target"),
        build_target_lookup(products),
        "target",
        "left_anti",
    )
    return dangling.groupBy("relation", "target").agg(
        count("*").alias("n_entries"),
        count_distinct("asin").alias("n_products"),
        F.min("asin").alias("first_asin"),
    )


def with_membership_flags(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Flag whether each review's ASIN is in the catalog (``in_catalog``) and any related list (``in_related``)."""
    return mark_members(
        reviews, "asin", in_catalog=products, in_related=_explode_related_keys(products)
    )


def _explode_related_keys(products: DataFrame) -> DataFrame:
    return products.select(explode(all_related()).alias("asin"))
