"""Load CSV exports into typed tables, and validate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from starshelf.analytics.records import find_invalid_records
from starshelf.functions.numbers import parse_whole_number
from starshelf.functions.reviews import helpful_votes, review_year, total_votes
from starshelf.operators.inference import with_inferred_types
from starshelf.operators.profiling import profile_columns
from starshelf.sources.csv_fields import read_fields
from starshelf.sources.csv_tables import export_from_header
from starshelf.sources.exports import PRODUCT_EXPORT, REVIEW_EXPORT, Export
from starshelf.sources.outputs import output_table
from starshelf.sources.scratch import temporary_tables


class ValidationError(ValueError):
    """Raised when strict validation finds invalid records."""


def ingest_reviews(
    spark: SparkSession, csv_path: str, output_dir: str, export: Export = REVIEW_EXPORT
) -> DataFrame:
    """Overwrite the ``reviews`` table with the well-formed records, parsing votes and year, and return it.

    Missing and malformed fields become null. Malformed records are written to ``review_csv_quarantine``.
    """
    typed_df = read_fields(spark, csv_path, export).select(
        "reviewer_id",
        "asin",
        "reviewer_name",
        export.value("helpful").alias("helpful"),
        helpful_votes("helpful").alias("helpful_votes"),
        total_votes("helpful").alias("total_votes"),
        "review_text",
        export.value("overall").alias("overall"),
        "summary",
        parse_whole_number(col("unix_review_time")).alias("unix_review_time"),
        "review_time",
        review_year("review_time").alias("review_year"),
        "sound",
        "csv_text",
    )
    return _write_table(typed_df, "reviews", export, output_dir)


def ingest_products(
    spark: SparkSession, csv_path: str, output_dir: str, export: Export = PRODUCT_EXPORT
) -> DataFrame:
    """Overwrite the ``products`` table with the well-formed records, parsing literals, and return it.

    Missing and malformed fields become null. Malformed records are written to ``product_csv_quarantine``.
    """
    return _write_table(
        export.decode(read_fields(spark, csv_path, export)),
        "products",
        export,
        output_dir,
    )


def ingest_inferred(
    spark: SparkSession, csv_path: str, output_dir: str, name: str, line_end: str = "\n"
) -> DataFrame:
    """Load CSV files into the table ``name`` with an inferred schema, and return a profile of its columns.

    Column names come from the header. Each column gets the narrowest of ``bigint``, ``double`` and ``string`` that
    holds all of its values. Malformed records are written to ``<name>_quarantine``. The files are parsed only once.
    """
    export = export_from_header(spark, csv_path, name, line_end)
    with temporary_tables(spark) as materialize:
        fields_df = materialize(read_fields(spark, csv_path, export))
        quarantine_malformed_records(fields_df, export, output_dir)
        typed_df = with_inferred_types(
            fields_df.filter("sound").select(*export.columns)
        )
        stored_df = output_table(spark, output_dir, name).replace(
            typed_df.toDF(*export.header)
        )
    return profile_columns(stored_df).select(lit(name).alias("source"), "*")


def quarantine_malformed_records(
    fields_df: DataFrame, export: Export, output_dir: str
) -> None:
    """Overwrite the export's quarantine table with the raw text of the malformed records."""
    table = output_table(
        fields_df.sparkSession, output_dir, f"{export.name}_quarantine"
    )
    table.replace(fields_df.filter(~col("sound")).select("csv_text"))


def validate(
    deliveries: Sequence[tuple[DataFrame, Export]],
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Return one row per validation error, and write the invalid records to the ``quarantine`` table.

    In strict mode, any invalid record raises :class:`ValidationError` after the quarantine table is written.
    """
    invalid_df, *other_dfs = (
        find_invalid_records(records, export) for records, export in deliveries
    )
    for other_df in other_dfs:
        invalid_df = invalid_df.unionByName(other_df)
    table = output_table(invalid_df.sparkSession, output_dir, "quarantine")
    quarantined_df = table.replace(invalid_df)
    if strict and (n_invalid := quarantined_df.count()):
        raise ValidationError(f"{n_invalid} faulty records; see {table.location}")
    return quarantined_df.select("source", "record_id", inline("faults"))


def _write_table(
    typed_df: DataFrame, name: str, export: Export, output_dir: str
) -> DataFrame:
    table = output_table(typed_df.sparkSession, output_dir, name)
    rejected_df = table.replace_sifted(
        typed_df, col("sound"), typed_df.drop("sound", "csv_text").columns
    )
    quarantine_malformed_records(rejected_df, export, output_dir)
    return table.read()
