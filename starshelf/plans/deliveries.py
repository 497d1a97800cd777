"""Queries over the raw CSV records in ``review_csv`` and ``product_csv``."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import records
from starshelf.jobs import deliveries, features, ingest
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, Export
from starshelf.sources.scratch import resolve_output_dir
from starshelf.sources.tables import load


def product_literal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the list and map literals in the product records to one row per value."""
    return records.flatten_literal_values(load(spark, data_dir, "product_csv"))


def csv_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the validation errors in both exports and quarantine the invalid records."""
    return ingest.validate(
        _load_exports(spark, data_dir), resolve_output_dir(spark, output_dir), strict
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each CSV column, with value counts per type."""
    reviews, products = (
        records.profile_column_types(*source)
        for source in _load_exports(spark, data_dir)
    )
    return reviews.unionByName(products)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming products into a stored catalog and return the action taken for each product."""
    products = load(spark, data_dir, "products")
    incoming = load(spark, data_dir, "product_csv")
    catalog = deliveries.upsert_catalog(
        products, incoming, resolve_output_dir(spark, output_dir)
    )
    return deliveries.summarize_catalog_changes(catalog)


def reviewer_profiles_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored reviewer profiles with incoming reviews."""
    reviews = load(spark, data_dir, "reviews")
    incoming = load(spark, data_dir, "review_csv")
    return deliveries.update_profiles(
        reviews, incoming, resolve_output_dir(spark, output_dir)
    )


def apply_fitted_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the catalog's imputation values and category index, then apply them to incoming products."""
    output_dir = resolve_output_dir(spark, output_dir)
    features.fit_catalog_steps(load(spark, data_dir, "products"), output_dir)
    incoming = records.parse_well_formed_records(
        load(spark, data_dir, "product_csv"), PRODUCT_EXPORT
    )
    return features.apply_catalog_steps(incoming, output_dir).select(
        "record_id",
        "asin",
        "mean_imputed_price",
        "median_imputed_price",
        "unknown_imputed_title",
        "category_index",
    )


def _load_exports(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, Export]]:
    return [
        (load(spark, data_dir, export.name), export)
        for export in (REVIEW_EXPORT, PRODUCT_EXPORT)
    ]
