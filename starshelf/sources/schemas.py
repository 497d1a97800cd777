"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

REVIEWS_SCHEMA = (
    StructType()
    .add("reviewer_id", StringType())
    .add("asin", StringType())
    .add("reviewer_name", StringType())
    .add("helpful", StringType())
    .add("review_text", StringType())
    .add("overall", DoubleType())
    .add("summary", StringType())
    .add("unix_review_time", DoubleType())
    .add("review_time", StringType())
)

PRODUCTS_SCHEMA = (
    StructType()
    .add("asin", StringType())
    .add("sales_rank", MapType(StringType(), IntegerType()))
    .add("im_url", StringType())
    .add("categories", ArrayType(ArrayType(StringType())))
    .add("title", StringType())
    .add("description", StringType())
    .add("price", DoubleType())
    .add("related", MapType(StringType(), ArrayType(StringType())))
    .add("brand", StringType())
)

# Column name mapping for exports and tables that use camelCase.
CAMEL_CASE_NAMES = {
    "reviewer_id": "reviewerID",
    "reviewer_name": "reviewerName",
    "review_text": "reviewText",
    "unix_review_time": "unixReviewTime",
    "review_time": "reviewTime",
    "sales_rank": "salesRank",
    "im_url": "imUrl",
}

# Landing table for raw CSV records: one row per record, with a record ID and delivery date.
DELIVERED_RECORDS_SCHEMA = (
    StructType()
    .add("record_id", LongType())
    .add("delivered_on", DateType())
    .add("csv_text", StringType())
)

PROCESSED_PRODUCTS_SCHEMA = (
    StructType()
    .add("asin", StringType())
    .add("title", StringType())
    .add("category", StringType())
)

EXAMPLES_SCHEMA = (
    StructType()
    .add("row_id", LongType())
    .add("features", ArrayType(DoubleType()))
    .add("overall", DoubleType())
)

TABLE_SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "review_csv": DELIVERED_RECORDS_SCHEMA,
    "product_csv": DELIVERED_RECORDS_SCHEMA,
    "product_processed": PROCESSED_PRODUCTS_SCHEMA,
    "ml_features_train": EXAMPLES_SCHEMA,
    "ml_features_test": EXAMPLES_SCHEMA,
}
