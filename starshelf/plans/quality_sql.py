"""DuckDB SQL for the data quality queries."""

from starshelf.plans.common_sql import LINK_CTE, PRODUCT_CTE, REVIEW_CTE
from starshelf.sources.schemas import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

_COLUMNS = [("review", name) for name in REVIEWS_SCHEMA.names] + [
    ("product", name) for name in PRODUCTS_SCHEMA.names
]

MISSING_VALUES = f"WITH {REVIEW_CTE}, {PRODUCT_CTE}" + " UNION ALL ".join(f"""
    SELECT '{table}s' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_present,
           100 * (n_rows - n_present) / nullif(n_rows, 0) AS pct_missing
    FROM {table}""" for table, column in _COLUMNS)

COLUMN_DISTINCT_COUNTS = f"WITH {REVIEW_CTE}, {PRODUCT_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}s' AS table_name, '{column}' AS column_name, count(*) AS n_distinct,
           coalesce(max(n), 0) AS top_count
    FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""
    for table, column in _COLUMNS
    if column not in ("sales_rank", "categories", "related")
)

_DANGLING_COUNTS = """
count(key) AS n_references, count(key) - count(products.asin) AS n_dangling,
count(DISTINCT key) - count(DISTINCT products.asin) AS n_dangling_keys,
(n_dangling > 0)::INT AS has_dangling"""

REFERENCE_INTEGRITY = f"""
WITH {LINK_CTE}
SELECT 'reviews' AS link, {_DANGLING_COUNTS}
FROM (SELECT asin AS key FROM reviews) LEFT JOIN products ON key = products.asin
UNION ALL
SELECT 'related', {_DANGLING_COUNTS}
FROM (SELECT target AS key FROM link) LEFT JOIN products ON key = products.asin"""

DANGLING_REVIEW_KEYS = """
SELECT asin, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers
FROM reviews ANTI JOIN products USING (asin) WHERE asin IS NOT NULL GROUP BY asin"""

DANGLING_RELATED_KEYS = f"""
WITH {LINK_CTE}
SELECT relation, target, count(*) AS n_entries, count(DISTINCT asin) AS n_products, min(asin) AS first_asin
FROM link WHERE target NOT IN (SELECT asin FROM products) GROUP BY relation, target"""

REVIEW_MEMBERSHIP = f"""
WITH {LINK_CTE}
SELECT reviewer_id, asin, review_time, coalesce(asin IN (SELECT asin FROM products), false) AS in_catalog,
       coalesce(asin IN (SELECT target FROM link), false) AS in_related
FROM reviews"""

REVIEW_CLEANING = f"""
WITH {REVIEW_CTE}
SELECT reviewer_id, asin, unix_review_time, overall,
       CASE WHEN reviewer_id IS NULL OR asin IS NULL THEN 'missing_key'
            WHEN asin NOT IN (SELECT asin FROM products) THEN 'unknown_product'
            WHEN overall IS NULL THEN 'missing_rating'
            WHEN row_number() OVER (PARTITION BY {", ".join(REVIEWS_SCHEMA.names)}) = 1 THEN 'kept'
            ELSE 'copy' END AS outcome
FROM review"""

CATALOG_LINK_REPAIR = """
WITH listing AS (
    SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS listed FROM products
),
entry AS (SELECT asin, relation, unnest(listed) AS target, generate_subscripts(listed, 1) AS place FROM listing),
known AS (
    SELECT asin, relation, list(target ORDER BY place) AS kept
    FROM entry WHERE target IN (SELECT asin FROM products) GROUP BY asin, relation
)
SELECT asin, relation, CASE WHEN listed IS NOT NULL THEN coalesce(kept, []) END AS targets,
       (coalesce(len(listed), 0) - coalesce(len(kept), 0))::INT AS n_removed
FROM products LEFT JOIN listing USING (asin) LEFT JOIN known USING (asin, relation)"""
