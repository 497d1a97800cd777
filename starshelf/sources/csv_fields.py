"""Parse CSV records into string fields, from files or from a table of raw records.

Every reader returns the export's columns as strings, with missing values as null, plus two columns:
``sound`` (true if the record has exactly the expected field count) and ``csv_text`` (the raw record;
the file readers populate it for corrupt records only).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
)

from starshelf.operators.running import running_totals
from starshelf.session import clone_session
from starshelf.sources.exports import Export
from starshelf.sources.sizes import input_bytes

# Strings treated as null: the empty string and pandas' default NA values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quoted fields may contain commas, newlines and doubled quotes. Backslashes are not escape characters.
_DIALECT = {
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": "1000000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unsound_text",
}
# Disable column pruning so the parser detects a wrong field count regardless of the columns selected.
_FILE_OPTIONS = {**_DIALECT, "header": "true", "columnPruning": "false"}
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Splitting a file costs several times as much as reading it in one task. It is only worthwhile for a
# large file that is also several times the average input size per core.
_LARGE_FILE_BYTES = 512 * 2**20
_FILE_SKEW_FACTOR = 4
_LINES_PER_SLICE = 2**16


def read_fields(
    spark: SparkSession,
    path: str | list[str],
    export: Export,
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob, or a list of them. Fail fast if a header does not match the export.

    Spark reads each multiline CSV file in a single task. Files larger than ``max_file_bytes`` (by default,
    those that would cause stragglers) are therefore read as splittable text and their lines reassembled
    into records, which requires well-formed quoting. Blank lines between records are skipped.
    """
    paths = path if isinstance(path, list) else [str(path)]
    check_headers(spark, paths, export)
    csv_df = (
        spark.read.schema(_text_schema(export))
        .options(**_FILE_OPTIONS)
        .csv(paths, lineSep=export.line_end)
    )
    total_bytes = input_bytes(csv_df)
    if max_file_bytes is None:
        max_file_bytes = max(
            _LARGE_FILE_BYTES,
            _FILE_SKEW_FACTOR * total_bytes // spark.sparkContext.defaultParallelism,
        )
    if total_bytes <= max_file_bytes:
        return _normalize_reader_rows(csv_df, export)
    is_large = col("_metadata.file_size") > max_file_bytes
    lines_df = spark.read.text(paths, lineSep=export.line_end).where(is_large)
    large_files_df = split_fields(_assemble_multiline_records(lines_df, export), export)
    large_files_df = large_files_df.withColumn(
        "csv_text", when(~col("sound"), col("csv_text"))
    )
    return _normalize_reader_rows(csv_df.where(~is_large), export).unionByName(
        large_files_df
    )


def read_header(spark: SparkSession, path: str, line_end: str) -> list[str]:
    """Return the column names from the first file's header."""
    return spark.read.options(**_FILE_OPTIONS).csv(str(path), lineSep=line_end).columns


def check_headers(spark: SparkSession, paths: Sequence[str], export: Export) -> None:
    """Raise unless each file's first non-blank line exactly matches the export's header, with optional quoting.

    Spark's built-in header check is case-insensitive and does not cover files read as text.
    """
    escaped_names = [re.escape(name.replace('"', '""')) for name in export.header]
    pattern = "\\A" + ",".join(f'(?:{name}|"{name}")' for name in escaped_names) + "\\z"
    lines_df = clone_session(spark, _ONE_TASK_PER_FILE).read.text(
        list(paths), lineSep=export.line_end
    )
    error = raise_error(
        concat(
            lit("CSV header does not conform to the schema: "), "_metadata.file_path"
        )
    )
    is_header = (
        when(col("value") == "", False)
        .when(col("value").rlike(pattern), True)
        .otherwise(error)
    )
    # A limit below an aggregation is applied per task, so each task stops reading after its file's header.
    lines_df.where(is_header).limit(1).count()


def split_fields(records_df: DataFrame, export: Export) -> DataFrame:
    """Parse ``csv_text`` (one record per row) into string fields, preserving the input columns."""
    parsed = from_csv("csv_text", _text_schema(export), _DIALECT)
    # Wrapping in a generator parses each record once; otherwise every downstream filter would reparse it.
    fields_df = records_df.select(
        "*", inline(array(parsed)).alias(*export.columns, "_unsound_text")
    )
    is_well_formed = col("_unsound_text").isNull() & (col("csv_text") != "")
    return fields_df.select(
        *records_df.columns,
        *_nullify_missing_markers(export),
        is_well_formed.alias("sound"),
    )


def _text_schema(export: Export) -> str:
    return ", ".join(f"`{name}` string" for name in (*export.header, "_unsound_text"))


def _nullify_missing_markers(export: Export) -> list[Column]:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return [
        expr(f"IF(`{name}` IN ({markers}), NULL, `{name}`) AS `{name}`")
        for name in export.columns
    ]


def _normalize_reader_rows(df: DataFrame, export: Export) -> DataFrame:
    renamed_df = df.toDF(*export.columns, "_unsound_text")
    # Spark disallows scanning only the corrupt record column, so add a no-op reference to a data column.
    text = coalesce("_unsound_text", nullif(export.columns[0], export.columns[0]))
    return renamed_df.select(
        text.alias("csv_text"),
        *_nullify_missing_markers(export),
        text.isNull().alias("sound"),
    )


def _assemble_multiline_records(lines_df: DataFrame, export: Export) -> DataFrame:
    """Reassemble lines into records. A line starts a record if an even number of quotes precedes it in its file."""
    text = col("value")
    block_start = col("_metadata.file_block_start")
    line_id = monotonically_increasing_id()
    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        struct(block_start.alias("block"), line_id.alias("line")).alias("place"),
        text,
        (text != "").cast("int").alias("lines"),
        (octet_length(text) - octet_length(replace(text, lit('"')))).alias("quotes"),
    )
    slice_keys = [
        struct(col("place.block"), floor(col("place.line") / _LINES_PER_SLICE))
    ]
    totals_df = running_totals(
        indexed_df, ["file"], "place", slice_keys, ["lines", "quotes"]
    )

    is_start = col("quotes_before") % 2 == 0
    body_df = totals_df.where(col("lines_before") > 0).withColumn(
        "alone", is_start & (col("quotes") % 2 == 0)
    )

    fragments_df = body_df.where(~col("alone")).select(
        "file", "place", text, is_start.cast("int").alias("starts")
    )
    sorted_lines = sort_array(collect_list(struct("place", text)))
    multiline_df = (
        running_totals(fragments_df, ["file"], "place", slice_keys, ["starts"])
        .groupBy("file", col("starts_before") + col("starts"))
        .agg(array_join(sorted_lines["value"], export.line_end).alias("csv_text"))
    )
    single_line_df = body_df.where(col("alone") & (text != "")).select(
        text.alias("csv_text")
    )
    return single_line_df.unionByName(multiline_df.select("csv_text"))
