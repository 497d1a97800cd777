"""Load input tables by name."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starshelf.sources import files
from starshelf.sources.outputs import StoredTable
from starshelf.sources.schemas import CAMEL_CASE_NAMES, TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return files.join(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to :func:`load_validated` if columns are missing."""
    path = table_path(data_dir, table_name)
    schema = TABLE_SCHEMAS[table_name]
    df = spark.read.schema(schema).parquet(path)
    file_columns = files.parquet_columns(df)
    return (
        df
        if file_columns is None or set(schema.names) <= set(file_columns)
        else load_validated(spark, path, table_name)
    )


def load_products_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``products`` and ``reviews`` tables, which most queries use."""
    return load(spark, data_dir, "products"), load(spark, data_dir, "reviews")


def load_validated(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files or another job's output, validate the columns and cast them to the table's schema.

    Camel-case column names such as ``salesRank`` are accepted. A missing column raises ``ValueError`` instead of
    being filled with nulls. MLlib vectors are converted to arrays.
    """
    table = StoredTable(spark, path)
    df = table.read() if table.exists() else spark.read.parquet(path)
    df = df.withColumnsRenamed(
        {
            camel: snake
            for snake, camel in CAMEL_CASE_NAMES.items()
            if snake not in df.columns
        }
    )
    schema = TABLE_SCHEMAS[table_name]
    missing_columns = [column for column in schema.names if column not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{path} is not a {table_name} table: it lacks {', '.join(missing_columns)}"
        )

    def cast_column(field: StructField) -> Column:
        column = col(field.name)
        if isinstance(df.schema[field.name].dataType, VectorUDT):
            column = vector_to_array(column)
        return column.cast(field.dataType).alias(field.name)

    return df.select(*[cast_column(field) for field in schema])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
