"""DuckDB SQL for the price queries."""

from starshelf.plans.common_sql import (
    LINK_CTE,
    PRODUCT_CTE,
    REVIEW_CTE,
    pearson_sql,
    feature_stats_sql,
)

_PRICE_STATISTICS = """
count(price) AS n_prices, avg(price) AS mean, stddev_samp(price) AS std,
quantile_cont(price, 0.5) AS median, min(price) AS min, max(price) AS max"""

_LOWER_MEDIAN = "list(price ORDER BY price NULLS LAST)[(count(price) + 1) // 2]"

CATALOG_OVERVIEW = f"WITH {PRODUCT_CTE} SELECT count(*) AS count_total, avg(price) AS mean_price FROM product"

PRICE_SUMMARY = f"WITH {PRODUCT_CTE} SELECT {_PRICE_STATISTICS} FROM product"

REVIEWED_PRICE_SUMMARY = f"WITH {PRODUCT_CTE} SELECT {_PRICE_STATISTICS} FROM reviews JOIN product USING (asin)"

_OBSERVATIONS = (
    "review JOIN product USING (asin) WHERE price IS NOT NULL AND overall IS NOT NULL"
)

PRICE_RATING_CORRELATION = f"""
WITH {REVIEW_CTE}, {PRODUCT_CTE}
SELECT count(*) AS n_pairs, {pearson_sql("price", "overall")} AS correlation FROM {_OBSERVATIONS}"""

CATEGORY_PRICE_RATING_CORRELATION = f"""
WITH {REVIEW_CTE}, {PRODUCT_CTE}
SELECT category, n_pairs, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation
FROM (
    SELECT category, count(*) AS n_pairs, {pearson_sql("price", "overall")} AS r
    FROM {_OBSERVATIONS} AND category IS NOT NULL GROUP BY category
)"""

_VARIABLES = ("price", "overall", "unix_review_time", "helpful_votes", "total_votes")
_MATRIX_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs, {pearson_sql(a, b)} AS correlation
    FROM joined WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _VARIABLES
    for b in _VARIABLES
)

CORRELATION_MATRIX = f"WITH {REVIEW_CTE}, {PRODUCT_CTE}, joined AS (FROM review JOIN product USING (asin)) {_MATRIX_CELLS}"

IMPUTED_PRODUCTS = f"""
WITH {PRODUCT_CTE}
SELECT asin, price IS NULL AS price_missing,
       coalesce(price, (SELECT avg(price) FROM product)) AS mean_imputed_price,
       coalesce(price, (SELECT {_LOWER_MEDIAN} FROM product)) AS median_imputed_price,
       coalesce(title, 'unknown') AS unknown_imputed_title
FROM product"""

IMPUTATION_STATS = f"""
SELECT count(*) AS count_total, {feature_stats_sql("mean_imputed_price")}, {feature_stats_sql("median_imputed_price")},
       count(*) FILTER (unknown_imputed_title = 'unknown') AS num_unknowns_unknown_imputed_title
FROM ({IMPUTED_PRODUCTS})"""

CATEGORY_IMPUTED_PRICES = f"""
WITH {PRODUCT_CTE}, typical AS (SELECT category, {_LOWER_MEDIAN} AS median FROM product GROUP BY category)
SELECT asin, category, coalesce(price, median, (SELECT {_LOWER_MEDIAN} FROM product)) AS imputed_price,
       CASE WHEN price IS NOT NULL THEN 'own' WHEN median IS NOT NULL THEN 'category' ELSE 'catalog' END
           AS price_source
FROM product LEFT JOIN typical USING (category)"""

PROPAGATED_PRICES = f"""
WITH RECURSIVE {PRODUCT_CTE}, {LINK_CTE},
filled(asin, filled_price, fill_round) USING KEY (asin) AS (
    SELECT asin, price, 0 FROM product WHERE price IS NOT NULL
    UNION ALL
    SELECT link.asin, avg(filled_price), max(fill_round) + 1
    FROM link JOIN filled ON link.target = filled.asin
    WHERE relation = 'also_viewed' AND link.asin NOT IN (SELECT asin FROM recurring.filled)
    GROUP BY link.asin
)
SELECT asin, filled_price, fill_round FROM products LEFT JOIN filled USING (asin)"""
