"""Schema inference for string columns, based on a full scan rather than a sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starshelf.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN


def infer_types(df: DataFrame) -> DataFrame:
    """Return the missing, integer, decimal and text value counts and the ``inferred_type`` per ``column_name``.

    The inferred type is the narrowest of ``bigint``, ``double`` and ``string`` that can represent every value.
    """
    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("rows"),
            count(name).alias("values"),
            count_if(col(name).rlike(NUMBER_PATTERN)).alias("numbers"),
            count_if(col(name).rlike(INTEGER_PATTERN)).alias("integers"),
        )
        for name in df.columns
    ]
    n_non_null = col("values")
    n_numeric = col("numbers")
    n_integer = col("integers")
    inferred_type = when((n_non_null > n_numeric) | (n_non_null == 0), "string").when(
        n_numeric > n_integer, "double"
    )
    column_counts = df.agg(array(*count_exprs).alias("tallies")).select(
        inline("tallies")
    )
    return column_counts.select(
        "column_name",
        (col("rows") - n_non_null).alias("n_missing"),
        n_integer.alias("n_integer"),
        (n_numeric - n_integer).alias("n_decimal"),
        (n_non_null - n_numeric).alias("n_text"),
        inferred_type.otherwise("bigint").alias("inferred_type"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type. This costs one more scan than using an explicit schema."""
    types = infer_types(df).select("column_name", "inferred_type").collect()
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types}
    )
