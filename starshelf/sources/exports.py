"""Definitions of the review and product CSV exports, with rules for parsing their fields into typed values."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructType

from starshelf.functions.literals import decode_literal
from starshelf.functions.numbers import NUMBER_PATTERN, parse_number
from starshelf.functions.reviews import is_vote_pair
from starshelf.sources import schemas


@dataclass(frozen=True)
class Export:
    """The layout of a CSV export: its schema, header and key constraints."""

    name: str
    schema: StructType
    header: tuple[str, ...]
    required_keys: tuple[str, ...] = ()
    unique_key: str | None = None
    vote_pairs: tuple[str, ...] = ()
    line_end: str = "\n"

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return self.schema.fieldNames()

    @property
    def checked_columns(self) -> list[str]:
        """The columns that require validation: non-string columns and vote pairs."""
        return [
            field.name
            for field in self.schema
            if not isinstance(field.dataType, StringType)
            or field.name in self.vote_pairs
        ]

    def camel_cased(self) -> "Export":
        """Return a copy of this export with a camelCase header. Column names are unchanged."""
        return replace(
            self,
            header=tuple(
                schemas.CAMEL_CASE_NAMES.get(name, name) for name in self.columns
            ),
        )

    def value(self, name: str) -> Column:
        """Parse a string field into its declared type, returning null if it is missing or malformed."""
        text = col(name)
        data_type = self.schema[name].dataType
        if isinstance(data_type, DoubleType):
            return parse_number(text)
        if isinstance(data_type, (ArrayType, MapType)):
            return decode_literal(text, data_type)
        return when(is_vote_pair(text), text) if name in self.vote_pairs else text

    def is_malformed(self, name: str) -> Column:
        """Return a boolean column that is true where the field is non-null but fails validation."""
        text = col(name)
        if isinstance(self.schema[name].dataType, DoubleType):
            return text.isNotNull() & ~text.rlike(NUMBER_PATTERN)
        return text.isNotNull() & self.value(name).isNull()

    def decode(self, fields_df: DataFrame) -> DataFrame:
        """Replace the string fields with their typed values. Other columns pass through."""
        return fields_df.withColumns(
            {name: self.value(name) for name in self.checked_columns}
        )


REVIEW_EXPORT = Export(
    name="review_csv",
    schema=schemas.REVIEWS_SCHEMA,
    header=tuple(schemas.REVIEWS_SCHEMA.names),
    required_keys=("reviewer_id", "asin"),
    vote_pairs=("helpful",),
)

PRODUCT_EXPORT = Export(
    name="product_csv",
    schema=schemas.PRODUCTS_SCHEMA,
    header=tuple(schemas.PRODUCTS_SCHEMA.names),
    required_keys=("asin",),
    unique_key="asin",
)
