"""Generate JSON reports from CSV exports.

Each export is parsed once. The columns a report needs are materialized and reused by every section.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from starshelf.analytics import prices, reviewers
from starshelf.analytics.quality import reference_integrity
from starshelf.concurrency import run_concurrently
from starshelf.functions.catalog import first_category
from starshelf.functions.numbers import round_half_even
from starshelf.jobs.ingest import quarantine_malformed_records
from starshelf.operators.correlation import joined_correlation
from starshelf.operators.profiling import missing_counts
from starshelf.sources.csv_fields import read_fields
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, Export
from starshelf.sources.reports import collect_summary, result_path, write_json
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df

# Maps quantile column names to their labels in the reports.
QUANTILE_LABELS = {"p25": "25%", "p50": "50%", "median": "50%", "p75": "75%"}


def reviewer_report(
    spark: SparkSession,
    review_csv: str,
    output_dir: str,
    export: Export = REVIEW_EXPORT,
) -> DataFrame:
    """Write ``reviewer_report.json``: the distribution of each reviewer measure, to two decimals.

    Returns the same numbers with one row per measure.
    """
    reviews = _extract_typed_columns(
        spark, review_csv, export, output_dir, reviewers.INPUT_COLUMNS
    )
    summary_df = reviewers.summary(reviews)
    stat_columns = summary_df.drop("measure", "count").columns
    rows = collect_summary(
        summary_df.withColumns(
            {name: round_half_even(col(name)) for name in stat_columns}
        )
    )

    rows.sort(key=lambda row: reviewers.METRIC_COLUMNS.index(row["measure"]))
    report = {
        row["measure"]: {
            QUANTILE_LABELS.get(name, name): row[name]
            for name in ("count", *stat_columns)
        }
        for row in rows
    }
    write_json(spark, result_path(output_dir, "reviewer_report"), report)
    return create_local_df(spark, rows, summary_df.schema.simpleString())


def quality_report(
    spark: SparkSession,
    review_csv: str,
    product_csv: str,
    output_dir: str,
    review_export: Export = REVIEW_EXPORT,
    product_export: Export = PRODUCT_EXPORT,
) -> DataFrame:
    """Write ``data_quality_report.json``, and return its numbers as ``section``, ``item`` and ``value``.

    The sections are ``q1``, the percentage missing per table and column; ``q2``, the correlation of price
    and rating; ``q3``, price statistics; ``q4``, products per category, commonest first; and ``q5`` and
    ``q6``, which are 1 if a review or a related list names an unknown product.
    """
    extract_args = [
        (review_csv, review_export, output_dir, ["present", "asin", "overall"]),
        (
            product_csv,
            product_export,
            output_dir,
            ["present", "asin", "price", "categories", "related"],
        ),
    ]
    reviews, products = run_concurrently(
        spark, lambda args: _extract_typed_columns(spark, *args), extract_args
    )
    findings_df = _build_quality_findings(products, reviews)
    rows = collect_summary(findings_df)

    def get_section(name: str) -> dict[str, float | None]:
        return {row["item"]: row["value"] for row in rows if row["section"] == name}

    def get_missing_pct(table: str, export: Export) -> dict[str, float | None]:
        return {
            label: get_section("q1")[f"{table}.{name}"]
            for name, label in zip(export.columns, export.header)
        }

    category_counts = sorted(
        get_section("q4").items(), key=lambda entry: (-entry[1], entry[0])
    )
    report = {
        "q1": {
            "products": get_missing_pct("products", product_export),
            "reviews": get_missing_pct("reviews", review_export),
        },
        "q2": get_section("q2")["correlation"],
        "q3": get_section("q3"),
        "q4": {category: int(count) for category, count in category_counts},
        "q5": int(get_section("q5")["flag"]),
        "q6": int(get_section("q6")["flag"]),
    }
    write_json(spark, result_path(output_dir, "data_quality_report"), report)
    return create_local_df(spark, rows, findings_df.schema.simpleString())


def _build_quality_findings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build all sections of the quality report as one query plan. Duplicate product keys are allowed."""

    def build_section(
        df: DataFrame, name: Column | str, item: Column, value_column: str
    ) -> DataFrame:
        rounded = round_half_even(col(value_column).cast("double"))
        return df.select(
            lit(name).alias("section"), item.alias("item"), rounded.alias("value")
        )

    def build_missing_values_section(table: str, df: DataFrame) -> DataFrame:
        item = concat(lit(f"{table}."), "column_name")
        return build_section(
            missing_counts(df.select("present.*")), "q1", item, "pct_missing"
        )

    stat_names = ("mean", "std", "median", "min", "max")
    stats_map = map_from_arrays(
        lit([QUANTILE_LABELS.get(name, name) for name in stat_names]),
        array(*stat_names),
    )
    category_counts_df = (
        products.select(first_category().alias("category"))
        .dropna()
        .groupBy("category")
        .count()
    )
    integrity_section = when(col("link") == "reviews", "q5").otherwise("q6")
    correlation_df = joined_correlation(products, "price", reviews, "overall", "asin")
    sections = [
        build_missing_values_section("reviews", reviews),
        build_missing_values_section("products", products),
        build_section(correlation_df, "q2", lit("correlation"), "correlation"),
        build_section(
            prices.summary(products).select(explode(stats_map)),
            "q3",
            col("key"),
            "value",
        ),
        build_section(category_counts_df, "q4", col("category"), "count"),
        build_section(
            reference_integrity(products, reviews),
            integrity_section,
            lit("flag"),
            "has_dangling",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _extract_typed_columns(
    spark: SparkSession,
    path: str,
    export: Export,
    output_dir: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return the requested typed columns of the valid records, and quarantine malformed records.

    The ``present`` struct has one field per export column, which is null where the raw value was missing.
    A typed value alone cannot distinguish missing from malformed input.
    """
    presence_flags = struct(
        *[when(col(name).isNotNull(), True).alias(name) for name in export.columns]
    )
    raw_df = read_fields(spark, path, export).withColumn("present", presence_flags)
    decoded_df = materialize(
        export.decode(raw_df).select(*columns, "sound", "csv_text")
    )
    quarantine_malformed_records(decoded_df, export, output_dir)
    return decoded_df.filter("sound").select(*columns)
