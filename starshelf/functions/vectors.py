"""Vector operations on arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    coalesce,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from starshelf.functions.numbers import clamp_to_unit_range


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, clamped to [-1, 1], or null if either is a zero vector."""
    return clamp_to_unit_range(
        try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    )


def is_complete_vector(vector: Column | str, size: int) -> Column:
    """Return whether an array has exactly ``size`` elements, none of them null or NaN."""
    # array_contains returns true if a NaN is present, otherwise null if a null is present, and false if neither is.
    has_no_missing = ~array_contains(vector, float("nan"))
    return coalesce((array_size(vector) == size) & has_no_missing, lit(False))
