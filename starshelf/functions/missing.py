"""Normalize missing values by treating NaN in floating-point columns as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it instead of returning NaN."""
    return nanvl(number, lit(None).cast("double"))


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_columns})
        if float_columns
        else df
    )
