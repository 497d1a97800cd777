"""Ingest review CSV files as they arrive.

The stream contains only the paths of new files. Each micro-batch is parsed by the batch CSV reader, so header
validation and splitting of large files work the same way as in batch jobs.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starshelf.sources.csv_fields import read_fields
from starshelf.sources.exports import REVIEW_EXPORT, Export
from starshelf.sources.outputs import output_table
from starshelf.sources.scratch import temporary_tables
from starshelf.streaming.runner import FILES_PER_BATCH, start_foreach_batch

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def start_review_ingest(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    export: Export = REVIEW_EXPORT,
) -> StreamingQuery:
    """Start a query that appends valid records to ``reviews`` and malformed records to ``quarantine``."""

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", path) for (path,) in paths_df.collect()
        ]
        with temporary_tables(spark) as materialize:
            parsed_df = materialize(export.decode(read_fields(spark, paths, export)))
            is_valid = col("sound")
            output_table(spark, output_dir, "quarantine").append(
                parsed_df.filter(~is_valid).select("csv_text"), batch_id
            )
            output_table(spark, output_dir, "reviews").append(
                parsed_df.filter(is_valid).select(*export.columns), batch_id
            )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return start_foreach_batch(
        reader.load(str(csv_folder)).select("path"), process_batch, output_dir, interval
    )


def read_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the reviews ingested so far."""
    return output_table(spark, output_dir, "reviews").read()


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the CSV text of the malformed records quarantined so far."""
    return output_table(spark, output_dir, "quarantine").read()
