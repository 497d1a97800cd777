"""Save summaries as JSON documents."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from starshelf.sources import files
from starshelf.sources.tables import create_local_df

logger = logging.getLogger(__name__)

MAX_SUMMARY_ROWS = 1_000_000


def collect_summary(summary: DataFrame) -> list[Row]:
    """Collect a summary to the driver. Raise rather than truncate if it exceeds ``MAX_SUMMARY_ROWS``."""
    rows = summary.take(MAX_SUMMARY_ROWS + 1)
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"a summary of over {MAX_SUMMARY_ROWS} rows belongs in a table, not in a JSON document"
        )
    return rows


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a JSON file atomically, overwriting any existing file."""
    files.write_text(
        spark,
        location,
        json.dumps(document, ensure_ascii=False, indent=2) + "\n",
        replace=True,
    )
    logger.info("wrote %s", location)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(files.read_text(spark, location))


def result_path(output_dir: str, name: str) -> str:
    """Return the path where :func:`save_result` writes the named job's result."""
    return files.join(output_dir, f"{name}.json")


def save_result(summary: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Save a job's summary to ``<name>.json`` as a list of rows, preserving nulls, and return the saved rows."""
    spark = summary.sparkSession
    rows = collect_summary(summary)
    write_json(
        spark,
        result_path(output_dir, name),
        [row.asDict(recursive=True) for row in rows],
    )
    return create_local_df(spark, rows, summary.schema.simpleString())
