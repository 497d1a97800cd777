"""Validate raw CSV records, infer their column types and flatten their nested values.

``records`` is a DataFrame with columns ``record_id``, ``delivered_on`` and ``csv_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    inline_outer,
    lit,
    map_entries,
    map_keys,
    posexplode,
    struct,
    transform,
    transform_values,
    when,
)

from starshelf.functions.catalog import all_related, first_category
from starshelf.operators.inference import infer_types
from starshelf.operators.profiling import scalar_columns
from starshelf.operators.skew import skew_join
from starshelf.sources.csv_fields import split_fields
from starshelf.sources.exports import PRODUCT_EXPORT, Export


def parse_well_formed_records(records: DataFrame, export: Export) -> DataFrame:
    """Parse well-formed records into typed rows, preserving ``record_id`` and ``delivered_on``."""
    return export.decode(split_fields(records, export).filter("sound")).drop(
        "csv_text", "sound"
    )


def find_invalid_records(records: DataFrame, export: Export) -> DataFrame:
    """Return records that fail validation, each with a ``faults`` array of ``(column_name, fault)`` errors.

    A record that is not well-formed gets only a ``field_count`` error. Others are checked for ``malformed``
    fields, ``missing_key`` and ``repeated_key`` (an earlier well-formed record has the same unique key).
    """
    fields = split_fields(records, export)
    checks = [
        _validation_error_when(name, "missing_key", col(name).isNull())
        for name in export.required_keys
    ]
    checks += [
        _validation_error_when(name, "malformed", export.is_malformed(name))
        for name in export.checked_columns
    ]
    if key := export.unique_key:
        arrival_order = struct("delivered_on", "record_id")
        keyed_records = fields.filter(col("sound") & col(key).isNotNull())
        key_stats = keyed_records.groupBy(key).agg(
            F.min(arrival_order).alias("first_arrival"), count("*").alias("copies")
        )
        fields = skew_join(fields, key_stats.filter(col("copies") > 1), key, "left")
        checks.append(
            _validation_error_when(
                key, "repeated_key", arrival_order > col("first_arrival")
            )
        )

    field_count_error = array(_validation_error_when("*", "field_count", lit(True)))
    errors = when(col("sound"), array_compact(array(*checks))).otherwise(
        field_count_error
    )
    validated = fields.select(
        lit(export.name).alias("source"), *records.columns, errors.alias("faults")
    )
    return validated.filter(array_size("faults") > 0)


def profile_column_types(records: DataFrame, export: Export) -> DataFrame:
    """Infer each column's type from its values, ignoring the declared type, and report the supporting counts."""
    fields = split_fields(records, export).filter("sound").select(*export.columns)
    return infer_types(fields).select(lit(export.name).alias("source"), "*")


def flatten_literal_values(records: DataFrame) -> DataFrame:
    """Flatten products' sales rank, category and related literals to one row per leaf value, with its position."""
    # Normalize all three columns to one schema: an array of entries, each with a nullable key and an item array.
    entries = {
        "sales_rank": map_entries(
            transform_values("sales_rank", lambda _, rank: array(rank))
        ),
        "categories": transform("categories", lambda path: struct(lit(None), path)),
        "related": map_entries("related"),
    }
    entries_schema = "array<struct<key: string, items: array<string>>>"
    columns = [
        struct(lit(name), value.cast(entries_schema)) for name, value in entries.items()
    ]
    return (
        parse_well_formed_records(records, PRODUCT_EXPORT)
        .select(
            "record_id", inline_outer(array(*columns)).alias("column_name", "entries")
        )
        .select("*", posexplode("entries").alias("entry_pos", "entry"))
        .select("*", col("entry.key").alias("entry_key"))
        .select("*", posexplode("entry.items").alias("item_pos", "value"))
        .select(
            "record_id", "column_name", "entry_pos", "item_pos", "entry_key", "value"
        )
    )


def build_flat_product_summary(products: DataFrame) -> DataFrame:
    """Build a flat view of each product's scalar columns and nested column sizes for validating ingestion."""
    return products.select(
        *scalar_columns(products),
        array_size(map_keys("sales_rank")).alias("n_ranks"),
        array_size("categories").alias("n_paths"),
        array_size(all_related()).alias("n_related"),
        first_category().alias("first_category"),
    )


def _validation_error_when(
    column_name: str, error_code: str, condition: Column
) -> Column:
    return when(
        condition,
        struct(lit(column_name).alias("column_name"), lit(error_code).alias("fault")),
    )
