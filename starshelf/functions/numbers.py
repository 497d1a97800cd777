"""Strict number parsing, rounding and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, rint, signum, when

# Accepted formats for a number, and for an integer that is guaranteed to fit in 64 bits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"

# Offset that makes log2 positive for every positive double; the minimum log2 is -1074.
_LOG_OFFSET = 1075


def parse_number(text: Column) -> Column:
    """Parse text as a double. Return null if it is malformed or out of range."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_whole_number(text: Column) -> Column:
    """Parse text as a bigint, truncating toward zero. Return null if it is malformed or overflows 64 bits.

    The value is cast through a decimal because a double loses precision above 2^53.
    """
    magnitude = F.abs(parse_number(text))
    truncated = text.try_cast("decimal(38,19)").try_cast("bigint")
    return when(magnitude < 0.5, lit(0).cast("bigint")).when(
        magnitude < 1e19, truncated
    )


def round_half_even(number: Column, places: int = 2) -> Column:
    """Round as NumPy does (scale, round half to even, scale back), normalizing ``-0.0`` to ``0.0``."""
    scale = 10.0**places
    return rint(number * scale) / scale + 0.0


def snap_to_zero(number: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly zero to remove floating-point noise."""
    return when(F.abs(number) < tolerance, 0.0).otherwise(number)


def clamp_to_unit_range(ratio: Column) -> Column:
    """Clamp a correlation or cosine to [-1, 1] to correct rounding error. Nulls are preserved."""
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def log_scale_bucket(number: Column, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value.

    This splits a column into ordered ranges without sampling it or knowing its scale.
    """
    bucket = floor((log2(F.abs(number)) + _LOG_OFFSET) * buckets_per_doubling)
    return when(number > 0, bucket).when(number < 0, -bucket).otherwise(0)
