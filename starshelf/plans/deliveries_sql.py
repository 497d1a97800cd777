"""DuckDB SQL for the raw CSV queries. Fields and literals are parsed with regular expressions."""

from starshelf.plans.common_sql import (
    PRODUCT_CTE,
    PROFILE_MEASURES,
    REVIEW_CTE,
    VOTES_AND_YEAR,
)
from starshelf.sources.csv_fields import MISSING_MARKERS
from starshelf.sources.schemas import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ESCAPE_PATTERN = r"\\(?:[\\\x27\x22nt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4})"
_STRING_PATTERN = rf"(?:\x27(?:[^\x27\\]|{_ESCAPE_PATTERN})*\x27|\x22(?:[^\x22\\]|{_ESCAPE_PATTERN})*\x22)"
_LIST_PATTERN = rf"\[ *(?:{_STRING_PATTERN} *(?:, *{_STRING_PATTERN} *)*)?\]"
_RANK_ENTRY_PATTERN = rf"({_STRING_PATTERN}) *: *(-?(?:0|[1-9][0-9]*))"
_RELATED_ENTRY_PATTERN = rf"({_STRING_PATTERN}) *: *({_LIST_PATTERN})"


def _split_fields_sql(table: str, columns: list[str]) -> str:
    select_list = ", ".join(
        f"CASE WHEN field[{i}] NOT IN {MISSING_MARKERS} THEN field[{i}] END AS {name}"
        for i, name in enumerate(columns, 1)
    )
    return f"""
    SELECT record_id, delivered_on, len(field) = 9 AS sound, {select_list}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda text: CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END
        ) AS field
        FROM {table}
    )"""


def _parse_number_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN {column}::DOUBLE END"


def _extract_items_sql(
    column: str, brackets: str, item_pattern: str, group: int = 0
) -> str:
    """Build SQL that extracts the items of a list or map literal as strings, or NULL if it is malformed."""
    literal_pattern = (
        rf"\{brackets[0]} *(?:{item_pattern} *(?:, *{item_pattern} *)*)?\{brackets[1]}"
    )
    extract_expr = f"regexp_extract_all({column}[2:-2], '{item_pattern}', {group})"
    return f"CASE WHEN regexp_full_match({column}, '{literal_pattern}') THEN {extract_expr} END"


def _unquote_sql(list_expr: str) -> str:
    """Build SQL that unquotes and unescapes each string in a list."""
    return rf"""list_transform({list_expr}, lambda text: coalesce(array_to_string(list_transform(
        regexp_extract_all(text[2:-2], '{_ESCAPE_PATTERN}|[^\\]+'),
        lambda piece: CASE WHEN piece[1] <> '\' THEN piece
                           WHEN piece[2] IN ('x', 'u') THEN chr(('0x' || piece[3:])::INT)
                           ELSE translate(piece[2], 'nt', chr(10) || chr(9)) END), ''), ''))"""


def _parse_string_lists_sql(list_expr: str) -> str:
    extract_expr = f"regexp_extract_all(names, '{_STRING_PATTERN}')"
    return f"list_transform({list_expr}, lambda names: {_unquote_sql(extract_expr)})"


# ``review_text_fields`` holds all records as strings; ``review_record`` holds the well-formed ones with typed values.
REVIEW_RECORD_CTE = f"""
review_text_fields AS ({_split_fields_sql("review_csv", REVIEWS_SCHEMA.names)}),
review_record AS (
    SELECT * REPLACE ({_parse_number_sql("overall")} AS overall, {_parse_number_sql("unix_review_time")} AS unix_review_time),
           {VOTES_AND_YEAR}
    FROM review_text_fields WHERE sound
)"""

PRODUCT_RECORD_CTE = f"""
product_text_fields AS ({_split_fields_sql("product_csv", PRODUCTS_SCHEMA.names)}),
product_record AS (
    SELECT * REPLACE (
        {_parse_number_sql("price")} AS price,
        map({_unquote_sql(_extract_items_sql("sales_rank", "{}", _RANK_ENTRY_PATTERN, 1))},
            ({_extract_items_sql("sales_rank", "{}", _RANK_ENTRY_PATTERN, 2)})::INT[]) AS sales_rank,
        {_parse_string_lists_sql(_extract_items_sql("categories", "[]", _LIST_PATTERN))} AS categories,
        map({_unquote_sql(_extract_items_sql("related", "{}", _RELATED_ENTRY_PATTERN, 1))},
            {_parse_string_lists_sql(_extract_items_sql("related", "{}", _RELATED_ENTRY_PATTERN, 2))}) AS related
    )
    FROM product_text_fields WHERE sound
)"""

PRODUCT_LITERAL_VALUES = f"""
WITH {PRODUCT_RECORD_CTE},
entry AS (
    SELECT record_id, 'sales_rank' AS column_name, generate_subscripts(map_keys(sales_rank), 1) AS place,
           unnest(map_keys(sales_rank)) AS entry_key, [unnest(map_values(sales_rank))::VARCHAR] AS items
    FROM product_record
    UNION ALL
    SELECT record_id, 'categories', generate_subscripts(categories, 1), NULL, unnest(categories)
    FROM product_record
    UNION ALL
    SELECT record_id, 'related', generate_subscripts(map_keys(related), 1), unnest(map_keys(related)),
           unnest(map_values(related))
    FROM product_record
)
SELECT record_id, column_name, (place - 1)::INT AS entry_pos,
       (generate_subscripts(items, 1) - 1)::INT AS item_pos, entry_key, unnest(items) AS value
FROM entry"""

# Each rule is (table, column, error type, SQL condition that matches invalid records).
_VALIDATION_RULES = [
    ("review", "*", "field_count", "NOT text.sound"),
    ("review", "reviewer_id", "missing_key", "text.sound AND text.reviewer_id IS NULL"),
    ("review", "asin", "missing_key", "text.sound AND text.asin IS NULL"),
    (
        "review",
        "helpful",
        "malformed",
        "typed.helpful IS NOT NULL AND typed.total_votes IS NULL",
    ),
    ("product", "*", "field_count", "NOT text.sound"),
    ("product", "asin", "missing_key", "text.sound AND text.asin IS NULL"),
    (
        "product",
        "asin",
        "repeated_key",
        """EXISTS (FROM product_record other WHERE other.asin = typed.asin
                   AND (other.delivered_on, other.record_id) < (typed.delivered_on, typed.record_id))""",
    ),
    *[
        (
            table,
            column,
            "malformed",
            f"text.sound AND text.{column} IS NOT NULL AND typed.{column} IS NULL",
        )
        for table, columns in [
            ("review", ["overall", "unix_review_time"]),
            ("product", ["price", "sales_rank", "categories", "related"]),
        ]
        for column in columns
    ],
]

CSV_VALIDATION = f"WITH {REVIEW_RECORD_CTE}, {PRODUCT_RECORD_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}_csv' AS source, record_id, '{column}' AS column_name, '{error_type}' AS fault
    FROM {table}_text_fields text LEFT JOIN {table}_record typed USING (record_id) WHERE {condition}"""
    for table, column, error_type, condition in _VALIDATION_RULES
)

CSV_TYPE_INFERENCE = f"WITH {REVIEW_RECORD_CTE}, {PRODUCT_RECORD_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}_csv' AS source, '{column}' AS column_name, count(*) FILTER (kind = 'missing') AS n_missing,
           count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'text') AS n_text,
           CASE WHEN n_text > 0 OR n_missing = count(*) THEN 'string'
                WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM (
        SELECT CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN regexp_full_match({column}, '[+-]?[0-9]{{1,18}}') THEN 'integer'
                    WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN 'decimal' ELSE 'text' END AS kind
        FROM {table}_text_fields WHERE sound
    )"""
    for table, schema in (("review", REVIEWS_SCHEMA), ("product", PRODUCTS_SCHEMA))
    for column in schema.names
)

CATALOG_UPSERT = f"""
WITH {PRODUCT_CTE}, {PRODUCT_RECORD_CTE},
latest AS (
    FROM product_record WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_on DESC, record_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS action FROM product ANTI JOIN latest USING (asin)
    UNION ALL BY NAME
    SELECT *, CASE WHEN asin IN (SELECT asin FROM products) THEN 'updated' ELSE 'inserted' END AS action
    FROM latest
)
SELECT asin, action, title, price, brand, nullif(categories[1][1], '') AS category,
       coalesce(len(flatten(map_values(related))), 0)::INT AS n_related
FROM merged"""

REVIEWER_PROFILES_INCREMENTAL = f"""
WITH {REVIEW_CTE}, {REVIEW_RECORD_CTE}
SELECT reviewer_id, {PROFILE_MEASURES}, max(delivered_on) AS last_delivery
FROM (FROM review UNION ALL BY NAME FROM review_record) WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""

APPLY_FITTED_FEATURES = f"""
WITH {PRODUCT_CTE}, {PRODUCT_RECORD_CTE},
level AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS category_index
    FROM product WHERE category IS NOT NULL GROUP BY category
)
SELECT record_id, asin, coalesce(price, (SELECT avg(price) FROM product)) AS mean_imputed_price,
       coalesce(price, (SELECT quantile_disc(price, 0.5) FROM product)) AS median_imputed_price,
       coalesce(title, 'unknown') AS unknown_imputed_title, category_index
FROM product_record LEFT JOIN level ON categories[1][1] = category"""
