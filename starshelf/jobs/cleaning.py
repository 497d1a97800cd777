"""Clean reviews and remove broken catalog links, recording everything removed in separate tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    transform_values,
    when,
)

from starshelf.analytics.links import build_target_lookup, explode_related_lists
from starshelf.functions.missing import replace_nans_with_nulls
from starshelf.operators.integrity import mark_members
from starshelf.operators.skew import Salting, skew_join
from starshelf.sources.outputs import output_table
from starshelf.sources.sizes import will_be_broadcast

# Duplicates of a review are expanded back into rows in chunks of this size, to keep array sizes bounded.
_COPIES_AT_ONCE = 10_000


def clean_reviews(
    products: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``clean_reviews`` and ``clean_reviews_quarantine`` tables; return every row with its ``outcome``.

    The outcome is the first match among ``missing_key``, ``unknown_product`` and ``missing_rating``. Remaining rows
    are deduplicated on all columns: one is marked ``kept`` and each duplicate ``copy``. NaN is replaced with null.
    """
    outcome = (
        when(col("reviewer_id").isNull() | col("asin").isNull(), "missing_key")
        .when(~col("in_catalog"), "unknown_product")
        .when(col("overall").isNull(), "missing_rating")
        .when(col("copy_number") == 1, "kept")
        .otherwise("copy")
    )
    classified_df = _mark_duplicates_and_orphans(reviews, products).select(
        *reviews.columns, outcome.alias("outcome")
    )
    clean_table = output_table(reviews.sparkSession, output_dir, "clean_reviews")
    rejected_df = clean_table.replace_sifted(
        classified_df, col("outcome") == "kept", reviews.columns
    )
    quarantine_table = output_table(
        reviews.sparkSession, output_dir, "clean_reviews_quarantine"
    )
    return (
        clean_table.read()
        .withColumn("outcome", lit("kept"))
        .unionByName(quarantine_table.replace(rejected_df))
    )


def repair_links(products: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``repaired_catalog`` and ``removed_links`` tables; return each repaired list with ``n_removed``.

    Null entries and references to unknown products are removed from the related lists. All other data and the entry
    order are preserved. A product without lists yields one row with a null ``relation``.
    """
    spark = products.sparkSession
    links_df = explode_related_lists(products, "asin").select(
        "asin", "relation", posexplode("targets").alias("position", "target")
    )
    unmatched_df = skew_join(
        links_df, build_target_lookup(products), "target", "left_anti"
    ).select(*links_df.columns)
    removed_df = output_table(spark, output_dir, "removed_links").replace(unmatched_df)

    def filter_targets(_: Column, targets: Column) -> Column:
        return F.filter(
            array_compact(targets), lambda target: ~array_contains("unknown", target)
        )

    # collect_set is bounded here because a product's unknown targets all come from a single input row.
    unknown_df = removed_df.groupBy("asin").agg(collect_set("target").alias("unknown"))
    related = coalesce(
        when(col("unknown").isNotNull(), transform_values("related", filter_targets)),
        "related",
    )
    repaired_df = (
        products.join(unknown_df, "asin", "left")
        .withColumn("related", related)
        .select(*products.columns)
    )
    stored_df = output_table(spark, output_dir, "repaired_catalog").replace(repaired_df)

    lists_df = stored_df.select(
        "asin", explode_outer("related").alias("relation", "targets")
    )
    removed_counts_df = removed_df.groupBy("asin", "relation").agg(
        count("*").cast("int").alias("n_removed")
    )
    return lists_df.join(removed_counts_df, ["asin", "relation"], "left").fillna(
        {"n_removed": 0}
    )


def _mark_duplicates_and_orphans(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``in_catalog`` and a 1-based ``copy_number`` among identical rows, shuffling each row only once.

    Joining a large catalog shuffles the reviews by product. Reviews with a hot (reviewer, product) key may all be
    duplicates, which that shuffle would send to a single task, so they are aggregated into counts instead.
    """
    rows = replace_nans_with_nulls(reviews)
    catalog = products.select("asin")
    if will_be_broadcast(catalog):
        return _mark_by_counting(rows, catalog, keys_from=reviews)

    salting = Salting.measure(reviews, ["asin"])
    is_hot_pair = (
        salting.is_hot() & Salting.measure(reviews, ["reviewer_id", "asin"]).is_hot()
    )
    # Safe to broadcast at any catalog size: there are never more hot products than shuffle partitions.
    hot_df = _mark_by_counting(
        rows.filter(is_hot_pair), catalog.filter(salting.is_hot()), keys_from=reviews
    )
    return _mark_by_sorting(rows.filter(~is_hot_pair), catalog, salting).unionByName(
        hot_df
    )


def _mark_by_sorting(
    rows: DataFrame, catalog: DataFrame, salting: Salting
) -> DataFrame:
    """Number duplicates and join the catalog with a single shuffle and sort, by sorting on the join keys first."""
    # Adding zero normalizes -0.0 to 0.0, as groupBy does, so it does not matter which duplicate is kept.
    rows = rows.withColumns(
        {name: col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"}
    )
    duplicate_window = Window.partitionBy(
        *salting.salted_keys, *rows.drop("asin").columns
    ).orderBy("asin")
    numbered_df = salting.cluster(rows).withColumn(
        "copy_number", row_number().over(duplicate_window)
    )
    return mark_members(
        numbered_df, "asin", clustered_by=salting, in_catalog=catalog
    ).drop("_salt")


def _mark_by_counting(
    rows: DataFrame, small_catalog: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Mark duplicates and orphans using partial aggregation, so a repeated review is shuffled once per task."""
    distinct_df = rows.groupBy(*rows.columns).agg(count("*").alias("n_equal"))
    chunk_end = least(col("first_of_run") + _COPIES_AT_ONCE - 1, "n_equal")
    return (
        mark_members(
            distinct_df, "asin", keys_from, in_catalog=broadcast(small_catalog)
        )
        .withColumn(
            "first_of_run", explode(sequence(lit(1), "n_equal", lit(_COPIES_AT_ONCE)))
        )
        .withColumn("copy_number", explode(sequence("first_of_run", chunk_end)))
        .drop("n_equal", "first_of_run")
    )
