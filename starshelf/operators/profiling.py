"""Data profiling: missing values, distinct counts, feature statistics and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    substring_index,
    try_divide,
    var_samp,
)
from pyspark.sql.types import AtomicType, FractionalType

from starshelf.functions.missing import nan_to_null, replace_nans_with_nulls
from starshelf.functions.text import comparison_key
from starshelf.sources.tables import create_local_df


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that are not arrays, maps or structs."""
    return [field.name for field in df.schema if isinstance(field.dataType, AtomicType)]


def missing_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_present`` and ``pct_missing`` (0 to 100) per ``column_name`` in one aggregation."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(name).alias("n_present"),
        )
        for name in df.columns
    ]
    per_column = (
        replace_nans_with_nulls(df)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )
    n_missing = col("n_rows") - col("n_present")
    return per_column.withColumn("pct_missing", try_divide(100.0 * n_missing, "n_rows"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute ``n_distinct`` and ``top_count`` (the count of the most frequent value) per scalar ``column_name``.

    All columns share one scan and one shuffle. Long strings are hashed before the shuffle.
    """
    names = scalar_columns(df)

    def build_grouping_key(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0 before the cast to string.
        value = (
            col(name) + 0
            if isinstance(df.schema[name].dataType, FractionalType)
            else col(name)
        )
        return comparison_key(value.cast("string"))

    counts = (
        replace_nans_with_nulls(df)
        .select(
            posexplode(array(*map(build_grouping_key, names))).alias(
                "position", "value"
            )
        )
        .filter(col("value").isNotNull())
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(count("*").alias("n_distinct"), F.max("count").alias("top_count"))
    )
    columns_df = create_local_df(
        df.sparkSession, enumerate(names), "position int, column_name string"
    )
    return columns_df.join(counts, "position", "left").drop("position").fillna(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a table of string and numeric columns: position, type, counts, and min/max/mean or total length."""
    normalized_df = replace_nans_with_nulls(
        df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    )

    def build_metrics(position: int, name: str, stored_type: str) -> Column:
        column = col(normalized_df.columns[position])
        is_string = stored_type == "string"
        numeric_value = (lit(None) if is_string else column).cast("double")
        total_chars = (
            coalesce(F.sum(length(column)), lit(0))
            if is_string
            else lit(None).cast("bigint")
        )
        metrics = {
            "column_name": lit(name),
            "position": lit(position),
            "stored_type": lit(stored_type),
            "n_rows": count("*"),
            "n_present": count(column),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "mean_value": avg(numeric_value),
            "text_chars": total_chars,
        }
        return struct(*[expr.alias(label) for label, expr in metrics.items()])

    column_metrics = [
        build_metrics(position, *name_and_type)
        for position, name_and_type in enumerate(df.dtypes)
    ]
    metrics_df = normalized_df.agg(array(*column_metrics).alias("columns")).select(
        inline("columns")
    )
    position = substring_index("column_name", "_", -1).cast("int").alias("position")
    profile_df = metrics_df.join(
        distinct_counts(normalized_df).select(position, "n_distinct"), "position"
    )
    return profile_df.select(
        *metrics_df.columns[:5], "n_distinct", *metrics_df.columns[5:]
    )


def moments(name: str) -> list[Column]:
    """Return aggregate expressions for ``mean_<name>`` and the sample ``variance_<name>``."""
    return [avg(name).alias(f"mean_{name}"), var_samp(name).alias(f"variance_{name}")]


def null_count(name: str) -> Column:
    """Return an aggregate expression that counts nulls as ``num_nulls_<name>``."""
    return count_if(col(name).isNull()).alias(f"num_nulls_{name}")


def feature_stats(
    df: DataFrame,
    numeric_cols: Sequence[str] = (),
    categorical_cols: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return a single row of summary statistics for a feature table.

    The row contains ``count_total``; the mean, variance and null count of each numeric feature; the null
    count and exact distinct count of each categorical feature; and any ``extra`` aggregates.
    """
    aggregates = [count("*").alias("count_total")]
    for name in numeric_cols:
        aggregates += [*moments(name), null_count(name)]
    for name in categorical_cols:
        aggregates += [
            null_count(name),
            count_distinct(name).alias(f"count_distinct_{name}"),
        ]
    return replace_nans_with_nulls(df).agg(*aggregates, *extra)


def summarize_vectors(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values``, ``mean``, ``variance``, ``min`` and ``max`` per ``position`` of an array column.

    Arrays may differ in length, and missing elements are skipped.
    """
    value = nan_to_null("element")
    return (
        df.select(*group_cols, posexplode(column).alias("position", "element"))
        .groupBy(*group_cols, "position")
        .agg(
            count(value).alias("n_values"),
            avg(value).alias("mean"),
            var_samp(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )


def preview(df: DataFrame, key: str, n_rows: int = 5) -> DataFrame:
    """Return the scalar columns of the first ``n_rows`` rows, ordered by ``key`` for reproducibility."""
    return (
        replace_nans_with_nulls(df.select(*scalar_columns(df)))
        .orderBy(key)
        .limit(n_rows)
    )


def lookup_by_key(df: DataFrame, key: str, value: object) -> DataFrame:
    """Return the scalar columns of rows where ``key`` equals ``value``. The filter is pushed down to the scan."""
    return replace_nans_with_nulls(
        df.filter(col(key) == value).select(*scalar_columns(df))
    )
