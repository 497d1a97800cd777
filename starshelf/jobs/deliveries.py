"""Incrementally merge CSV deliveries into stored tables.

A delivery is the set of records with the same ``delivered_on``. A table records each delivery in the same commit as
its rows, so a restart resumes at the first unmerged delivery and replaying a delivery is a no-op. A delivery must
be complete when it is first submitted: resubmitting it with different records raises an error.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from starshelf.analytics import reviewers
from starshelf.functions.catalog import all_related, top_category
from starshelf.functions.missing import replace_nans_with_nulls
from starshelf.sources import files
from starshelf.sources.csv_fields import split_fields
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, Export
from starshelf.sources.outputs import StoredTable, output_table
from starshelf.sources.reports import read_json, write_json
from starshelf.sources.scratch import materialize, release

logger = logging.getLogger(__name__)


class ChangedDeliveryError(ValueError):
    """Raised when a delivery is resubmitted with different records. Late records need their own delivery date."""


def upsert_catalog(
    products: DataFrame, records: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert new deliveries into the ``catalog`` table, initialized from ``products``, and return it.

    The latest record for a key replaces the whole product, even if deliveries arrive out of order. In addition
    to the nine product columns, the table holds that record's ``delivered_on`` and ``record_id``, and an
    ``original`` flag for keys that were in the initial load.
    """
    table = output_table(records.sparkSession, output_dir, "catalog")
    if not table.exists():
        null_metadata = {
            "record_id": lit(None).cast("bigint"),
            "delivered_on": lit(None).cast("date"),
        }
        table.replace(
            replace_nans_with_nulls(products).withColumns(
                {**null_metadata, "original": lit(True)}
            ),
            ["asin"],
        )

    is_valid = col("sound") & col("asin").isNotNull()
    for day, delivery_df in _iter_new_deliveries(
        table, records, PRODUCT_EXPORT, PRODUCT_EXPORT.columns, is_valid
    ):
        table.upsert(
            delivery_df.withColumn("original", lit(False)),
            ["asin"],
            day,
            _get_latest_versions,
        )
    return table.read()


def summarize_catalog_changes(catalog: DataFrame) -> DataFrame:
    """Summarize each product in a merged catalog with its ``action``: kept, updated or inserted."""
    action = when(col("delivered_on").isNull(), "kept").when(col("original"), "updated")
    return catalog.select(
        "asin",
        action.otherwise("inserted").alias("action"),
        "title",
        "price",
        "brand",
        top_category().alias("category"),
        coalesce(array_size(all_related()), lit(0)).alias("n_related"),
    )


def update_profiles(
    reviews: DataFrame, records: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert new deliveries into the ``reviewer_tallies`` table and return the profiles with ``last_delivery``.

    ``reviews`` is read only to initialize the table. Deliveries that are already merged are skipped.
    """
    table = output_table(records.sparkSession, output_dir, "reviewer_tallies")

    def aggregate_reviews(df: DataFrame, day: str | None) -> DataFrame:
        return reviewers.tallies(df).withColumn("last_delivery", lit(day).cast("date"))

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        return reviewers.merge_reviewer_aggregates(
            partials_df, F.max("last_delivery").alias("last_delivery")
        )

    if not table.exists():
        table.replace(aggregate_reviews(reviews, None), ["reviewer_id"])
    for day, batch_df in _iter_new_deliveries(
        table, records, REVIEW_EXPORT, reviewers.INPUT_COLUMNS, col("sound")
    ):
        table.upsert(
            aggregate_reviews(batch_df, day), ["reviewer_id"], day, merge_aggregates
        )
    return reviewers.build_profiles_from_aggregates(table.read(), "last_delivery")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each product. Rows from the initial load count as the oldest."""
    version = struct(*versions.drop("asin", "original").columns)
    latest_df = versions.groupBy("asin").agg(
        max_by(version, struct("delivered_on", "record_id")).alias("latest"),
        bool_or("original").alias("original"),
    )
    return latest_df.select("asin", "latest.*", "original")


def _iter_new_deliveries(
    table: StoredTable,
    records: DataFrame,
    export: Export,
    columns: Sequence[str],
    is_valid: Column,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the ISO date and the valid, typed rows of each unmerged delivery, in date order.

    Invalid records are appended to ``<table>_quarantine`` first. All new deliveries are parsed in one pass.
    """
    delivery_days = _validate_delivery_dates(table, records)
    new_days = sorted(
        day for day in delivery_days if not table.includes(day.isoformat())
    )
    logger.info(
        "%d of %d deliveries are new to %s",
        len(new_days),
        len(delivery_days),
        table.location,
    )
    if not new_days:
        return
    typed_df = export.decode(
        split_fields(records.filter(col("delivered_on").isin(new_days)), export)
    )
    rejected_text = when(~is_valid, col("csv_text")).alias("csv_text")
    # Sort by date so that each day's read can skip other days' rows using Parquet statistics.
    parsed_df = typed_df.select("record_id", "delivered_on", *columns, rejected_text)
    parsed_df = materialize(parsed_df.sortWithinPartitions("delivered_on"))

    quarantine_table = StoredTable(table.spark, f"{table.location}_quarantine")
    for day in new_days:
        delivery_df = parsed_df.filter(col("delivered_on") == day)
        quarantine_table.append(
            delivery_df.filter(col("csv_text").isNotNull()).drop(*columns),
            day.isoformat(),
        )
        yield day.isoformat(), delivery_df.filter(col("csv_text").isNull()).drop(
            "csv_text"
        )
    release(parsed_df)


def _validate_delivery_dates(table: StoredTable, records: DataFrame) -> list[date]:
    """Validate each delivery against the manifest written on its first submission, and return the delivery dates."""
    checksum = bit_xor(xxhash64("record_id"))
    delivery_stats = records.groupBy("delivered_on").agg(count("*"), checksum).collect()
    for day, n_records, id_checksum in delivery_stats:
        manifest_path = files.join(table.location, "_deliveries", f"{day}.json")
        manifest = {"n_records": n_records, "id_checksum": id_checksum}
        if not files.exists(table.spark, manifest_path):
            write_json(table.spark, manifest_path, manifest)
        elif (stored_manifest := read_json(table.spark, manifest_path)) != manifest:
            raise ChangedDeliveryError(
                f"the delivery of {day} was {stored_manifest} and is now {manifest}"
            )
    return [day for day, _, _ in delivery_stats]
