"""Read CSV files into typed DataFrames for exploration. Unlike the ingest jobs, these readers drop corrupt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starshelf.operators.inference import with_inferred_types
from starshelf.sources.csv_fields import read_fields, read_header
from starshelf.sources.exports import Export


def read_typed(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Read well-formed records using the export's declared schema, decoding nested literals."""
    return export.decode(read_fields(spark, path, export).filter("sound")).select(
        *export.columns
    )


def read_inferred(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read well-formed records from CSV files with a header, inferring each column's type from all its values."""
    export = export_from_header(spark, path, "csv", line_end)
    return with_inferred_types(read_typed(spark, path, export)).toDF(*export.header)


def export_from_header(
    spark: SparkSession, path: str, name: str, line_end: str = "\n"
) -> Export:
    """Build an all-string ``Export`` from the first file's header, for CSV files with no declared schema."""
    header = read_header(spark, path, line_end)
    # Use positional column names, since header names may contain dots or collide with the reader's own columns.
    string_schema = StructType(
        [StructField(f"field_{i}", StringType()) for i in range(len(header))]
    )
    return Export(name, string_schema, tuple(header), line_end=line_end)
