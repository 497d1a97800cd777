"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    lit,
    lower,
    octet_length,
    sha2,
    split,
    to_binary,
    unhex,
    when,
)

_DIGEST_BYTES = 32


def tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on spaces, preserving punctuation and empty tokens.

    Using the root Unicode collation makes the result independent of the JVM locale.
    """
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return split(lowercased.cast("string"), " ")


def comparison_key(text: Column | str) -> Column:
    """Return a grouping key of at most 32 bytes, to avoid shuffling long strings.

    Short strings use their UTF-8 bytes as the key; longer strings use the SHA-256 digest of the full value.
    """
    is_short = octet_length(text) < _DIGEST_BYTES
    return when(is_short, to_binary(text, lit("utf-8"))).otherwise(
        unhex(sha2(text, 256))
    )


def concat_with_lengths(*columns: Column | str) -> Column:
    """Concatenate length-prefixed strings so that different inputs never collide. Null is distinct from ``''``."""
    parts = [concat(octet_length(column), lit(":"), column) for column in columns]
    return concat(*[coalesce(part, lit("-")) for part in parts])
