"""Parse Python-style list and map literals, such as ``{'also_viewed': ['Q1', "Q2"]}``.

The text is never evaluated. It is validated against a regex derived from the column's type, then
parsed with Spark's JSON reader.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, replace, when
from pyspark.sql.types import ArrayType, DataType, IntegerType, MapType, StringType

# Possessive quantifiers let the JVM match iteratively, so long lists cannot cause a stack overflow.
_ESCAPE_PATTERN = r"""\\(?:[\\'"nt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4})"""
_STRING_PATTERN = (
    rf"""(?:'(?:[^'\\]++|{_ESCAPE_PATTERN})*+'|"(?:[^"\\]++|{_ESCAPE_PATTERN})*+")"""
)
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}


def decode_literal(text: Column, data_type: ArrayType | MapType) -> Column:
    """Parse a literal that matches ``data_type`` exactly. Malformed text yields null, never a partial result."""
    # JSON has no \xNN escape. Rewrite escaped backslashes first so they are not mistaken for the start of one.
    json_text = replace(
        replace(text, lit("\\\\"), lit("\\u005c")), lit("\\x"), lit("\\u00")
    )
    return when(
        text.rlike(rf"\A{_build_type_pattern(data_type)}\z"),
        from_json(json_text, data_type, _JSON_OPTIONS),
    )


def _build_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _STRING_PATTERN
    if isinstance(data_type, IntegerType):
        return _INTEGER_PATTERN
    if isinstance(data_type, ArrayType):
        return (
            rf"\[{_build_items_pattern(_build_type_pattern(data_type.elementType))}\]"
        )
    if isinstance(data_type, MapType) and isinstance(data_type.keyType, StringType):
        entry_pattern = (
            f"{_STRING_PATTERN} *+: *+{_build_type_pattern(data_type.valueType)}"
        )
        return rf"\{{{_build_items_pattern(entry_pattern)}\}}"
    raise TypeError(f"literals of type {data_type.simpleString()} are not supported")


def _build_items_pattern(item_pattern: str) -> str:
    return f" *+(?:{item_pattern} *+(?:, *+{item_pattern} *+)*+)?"
