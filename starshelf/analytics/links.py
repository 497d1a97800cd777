"""Graph analytics over related-product lists, such as also-viewed and also-bought."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
)

from starshelf.analytics.ratings import with_rating_stats
from starshelf.functions.catalog import (
    ALSO_VIEWED,
    all_related,
    related_list,
    top_category,
)
from starshelf.functions.missing import nan_to_null
from starshelf.operators.components import component_roots
from starshelf.operators.integrity import mark_members
from starshelf.operators.pagerank import pagerank
from starshelf.operators.skew import Salting, skew_join
from starshelf.sources.scratch import materialize


def explode_related_lists(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per product and ``relation`` with non-null ``targets``, plus the given product columns."""
    related_lists = products.select(
        *columns, explode("related").alias("relation", "targets")
    )
    return related_lists.filter(col("targets").isNotNull())


def build_target_lookup(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given product columns, keyed by ``target`` for joining to edges."""
    return products.select(col("asin").alias("target"), *columns)


def build_edges(products: DataFrame) -> DataFrame:
    """Return one edge per non-null list entry, with its position and whether its target is in the catalog."""
    edges = explode_related_lists(products, "asin").select(
        "asin", "relation", posexplode("targets").alias("position", "target")
    )
    return mark_members(
        edges.dropna(subset="target"),
        "target",
        target_known=build_target_lookup(products),
    )


def with_also_viewed_stats(products: DataFrame) -> DataFrame:
    """Add the length of the also-viewed list and the mean price of the products it references.

    Entries with no matching product or no price count toward the length only. Duplicates count each time.
    """
    also_viewed = related_list(ALSO_VIEWED)
    prices = build_target_lookup(products, "price").dropna()
    mean_price = avg("price").alias("mean_price_also_viewed")
    means = _aggregate_targets(
        products.select("asin", also_viewed.alias("targets")),
        ["asin"],
        prices,
        mean_price,
    )
    with_counts = products.withColumn("count_also_viewed", array_size(also_viewed))
    return with_counts.join(means, "asin", "left")


def compute_neighbor_features(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute list length and the count, mean price and mean rating of matched targets per product and relation."""
    related_lists = explode_related_lists(products, "asin")
    keys = ["asin", "relation"]
    neighbors = build_target_lookup(
        with_rating_stats(products, reviews),
        nan_to_null("price").alias("price"),
        "mean_rating",
    )
    neighbor_stats = _aggregate_targets(
        related_lists,
        keys,
        neighbors,
        count("*").cast("int").alias("n_known"),
        avg("price").alias("mean_neighbor_price"),
        avg("mean_rating").alias("mean_neighbor_rating"),
    )
    list_sizes = related_lists.select(*keys, array_size("targets").alias("n_listed"))
    return list_sizes.join(neighbor_stats, keys, "left").fillna({"n_known": 0})


def build_category_link_matrix(products: DataFrame) -> DataFrame:
    """Count edges between categories per relation, with their share of the source category's outgoing edges."""
    categorized = products.withColumn("category", top_category()).dropna(
        subset="category"
    )
    source_keys = ["relation", "source_category"]
    # Pre-aggregate to avoid join skew: each target has at most one row per relation and source category.
    incoming_counts = (
        explode_related_lists(categorized, col("category").alias("source_category"))
        .select(*source_keys, explode("targets").alias("target"))
        .groupBy(*source_keys, "target")
        .count()
    )
    return (
        incoming_counts.join(
            build_target_lookup(categorized, col("category").alias("target_category")),
            "target",
        )
        .groupBy(*source_keys, "target_category")
        .agg(F.sum("count").alias("n_links"))
        .withColumn(
            "link_share",
            col("n_links") / F.sum("n_links").over(Window.partitionBy(*source_keys)),
        )
    )


def compute_reviewer_overlap(
    products: DataFrame, reviews: DataFrame, relation: str = ALSO_VIEWED
) -> DataFrame:
    """Compute both products' reviewer counts, the shared reviewer count and the Jaccard index for each edge."""
    product_reviewers = materialize(
        reviews.select("asin", "reviewer_id").dropna().distinct()
    )
    reviewer_counts = product_reviewers.groupBy("asin").agg(
        count("*").alias("n_reviewers")
    )
    with_counts = (
        products.select("asin", "related")
        .join(reviewer_counts, "asin", "left")
        .fillna({"n_reviewers": 0})
    )
    target = explode(array_distinct(related_list(relation))).alias("target")
    edges = skew_join(
        with_counts.select("asin", "n_reviewers", target).filter(
            col("asin") != col("target")
        ),
        build_target_lookup(
            with_counts, col("n_reviewers").alias("n_target_reviewers")
        ),
        "target",
        keys_from=products.select(target),
    )
    edges = materialize(edges)

    overlap = edges.join(
        _count_shared_reviewers(edges, product_reviewers), ["asin", "target"], "left"
    ).fillna({"n_shared": 0})
    union_size = col("n_reviewers") + col("n_target_reviewers") - col("n_shared")
    return overlap.withColumn("jaccard", try_divide("n_shared", union_size))


def components(products: DataFrame) -> DataFrame:
    """Label each product with the smallest ``asin`` and the size of its connected component over all relations."""
    nodes, edges = _build_indexed_graph(products, all_related())
    nodes_with_roots = nodes.join(component_roots(edges), "node", "left")
    members = materialize(
        nodes_with_roots.select("asin", coalesce("root", "node").alias("root"))
    )
    component_stats = members.groupBy("root").agg(
        F.min("asin").alias("component"), count("*").alias("component_size")
    )
    return skew_join(members, component_stats, "root").drop("root")


def compute_centrality(
    products: DataFrame,
    relation: str = ALSO_VIEWED,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's degrees and PageRank score in the graph of the given relation."""
    nodes, edges = _build_indexed_graph(products, related_list(relation))
    return pagerank(nodes, edges, iterations, damping).drop("node")


def _aggregate_targets(
    related_lists: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    *aggregates: Column
) -> DataFrame:
    """Explode each related list, join its entries to ``targets`` and aggregate by ``keys``."""
    edges = related_lists.select(*keys, explode("targets").alias("target"))
    return skew_join(edges, targets, "target").groupBy(*keys).agg(*aggregates)


def _count_shared_reviewers(
    edges: DataFrame, product_reviewers: DataFrame
) -> DataFrame:
    """Compute ``n_shared`` for edges whose endpoints have at least one reviewer in common.

    Each edge is joined to the reviewers of its less-reviewed endpoint, then semi-joined to those of the other.
    This avoids replicating a popular product's reviewers for every product that references it.
    """

    def orient_endpoints(first: str, second: str, *aliases: str) -> list[Column]:
        endpoints = when(col("swapped"), array(second, first)).otherwise(
            array(first, second)
        )
        return [endpoints[index].alias(name) for index, name in enumerate(aliases)]

    pairs = (
        edges.filter(least("n_reviewers", "n_target_reviewers") > 0)
        .withColumn("swapped", col("n_reviewers") > col("n_target_reviewers"))
        .select("swapped", *orient_endpoints("asin", "target", "smaller", "larger"))
    )
    smaller_side, larger_side = (
        product_reviewers.withColumnRenamed("asin", side)
        for side in ("smaller", "larger")
    )
    # Only reviewers with very many reviewed products can produce hot keys in the semi-join.
    hot_reviewer_rows = smaller_side.filter(
        Salting.measure(product_reviewers, ["reviewer_id"]).is_hot()
    )
    candidates = skew_join(smaller_side, pairs, "smaller")
    shared_reviewers = skew_join(
        candidates,
        larger_side,
        ["larger", "reviewer_id"],
        "left_semi",
        keys_from=hot_reviewer_rows.join(pairs, "smaller"),
    )
    return shared_reviewers.groupBy(
        *orient_endpoints("smaller", "larger", "asin", "target")
    ).agg(count("*").alias("n_shared"))


def _build_indexed_graph(
    products: DataFrame, related_asins: Column
) -> tuple[DataFrame, DataFrame]:
    """Return product nodes with integer ids and the distinct edges between them, excluding self-loops.

    Integer ids reduce downstream shuffle size. They are materialized first so that a retry cannot reassign them.
    """
    node_id = monotonically_increasing_id().alias("node")
    indexed = materialize(
        products.select("asin", node_id, array_distinct(related_asins).alias("targets"))
    )
    nodes = indexed.select("asin", "node")
    entries = indexed.select(
        col("node").alias("source"), explode("targets").alias("asin")
    )
    edges = skew_join(entries, nodes, "asin").select(
        "source", col("node").alias("target")
    )
    return nodes, edges.filter(col("source") != col("target"))
