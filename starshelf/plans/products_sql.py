"""DuckDB SQL for the product and category queries."""

from starshelf.plans.common_sql import PRODUCT_CTE, REVIEW_CTE, feature_stats_sql
from starshelf.plans.links_sql import ALSO_VIEWED_PRICES
from starshelf.plans.prices_sql import IMPUTED_PRODUCTS
from starshelf.plans.ratings_sql import PRODUCT_RATINGS

_SELECT_SCALAR_COLUMNS = f"WITH {PRODUCT_CTE} SELECT asin, im_url, title, description, price, brand FROM product"

PRODUCT_PREVIEW = f"{_SELECT_SCALAR_COLUMNS} ORDER BY asin LIMIT 5"

PRODUCT_LOOKUP = f"{_SELECT_SCALAR_COLUMNS} WHERE asin = 'Q75HYTK5QS'"

PRODUCT_CATEGORY_RANKS = f"""
WITH {PRODUCT_CTE},
entry AS (
    SELECT asin, unnest(map_keys(sales_rank)) AS best_sales_category,
           unnest(map_values(sales_rank)) AS best_sales_rank
    FROM products
)
SELECT asin, category, best_sales_category, best_sales_rank FROM product LEFT JOIN entry USING (asin)"""

_SALES_CATEGORY_COUNTS = """
count(*) - count(best_sales_category) AS num_nulls_best_sales_category,
count(DISTINCT best_sales_category) AS count_distinct_best_sales_category"""

CATEGORY_RANK_STATS = f"""
SELECT count(*) AS count_total, avg(best_sales_rank) AS mean_best_sales_rank,
       var_samp(best_sales_rank) AS variance_best_sales_rank,
       count(*) - count(category) AS num_nulls_category, count(DISTINCT category) AS count_distinct_category,
       {_SALES_CATEGORY_COUNTS}
FROM ({PRODUCT_CATEGORY_RANKS})"""

PRODUCT_FIRST_RANK = f"""
WITH {PRODUCT_CTE}
SELECT asin, first_category, map_keys(sales_rank)[1] AS best_sales_category,
       map_values(sales_rank)[1] AS best_sales_rank
FROM product"""

FIRST_RANK_STATS = f"""
SELECT count(*) AS count_total, {feature_stats_sql("best_sales_rank")},
       count(*) - count(first_category) AS num_nulls_first_category,
       count(DISTINCT first_category) AS count_distinct_first_category, {_SALES_CATEGORY_COUNTS}
FROM ({PRODUCT_FIRST_RANK})"""

PRODUCT_FEATURE_TABLE = f"""
SELECT asin, mean_rating, count_rating, nullif(first_category, '') AS category, best_sales_category,
       best_sales_rank, count_also_viewed, mean_price_also_viewed, mean_imputed_price, median_imputed_price,
       unknown_imputed_title
FROM ({PRODUCT_FIRST_RANK})
JOIN ({PRODUCT_RATINGS}) USING (asin)
JOIN ({ALSO_VIEWED_PRICES}) USING (asin)
JOIN ({IMPUTED_PRODUCTS}) USING (asin)"""

CATEGORY_COUNTS = f"""
WITH {PRODUCT_CTE}
SELECT first_category AS category, count(*) AS n_products,
       (row_number() OVER (ORDER BY count(*) DESC, first_category))::INT AS rank
FROM product WHERE first_category IS NOT NULL GROUP BY first_category"""

CATEGORY_TREE_COUNTS = f"""
WITH {PRODUCT_CTE},
route AS (SELECT asin, price, unnest(categories) AS names FROM product),
prefix AS (SELECT *, generate_subscripts(names, 1)::INT AS depth FROM route),
node AS (
    SELECT DISTINCT asin, price, depth, array_to_string(names[:depth], ' > ') AS path
    FROM prefix WHERE len(list_filter(names[:depth], lambda name: name <> '')) = depth
)
SELECT depth, path, count(*) AS n_products, avg(price) AS mean_price FROM node GROUP BY depth, path"""

CATEGORY_PROFILE = f"""
WITH {REVIEW_CTE}, {PRODUCT_CTE},
rated AS (
    SELECT category AS name, count(overall) AS n_ratings, avg(overall) AS mean_rating
    FROM product LEFT JOIN review USING (asin) GROUP BY category
)
SELECT category, count(*) AS n_products, 100 * (count(*) - count(price)) / count(*) AS pct_missing_price,
       100 * (count(*) - count(title)) / count(*) AS pct_missing_title, avg(price) AS mean_price,
       quantile_cont(price, 0.5) AS median_price, n_ratings, mean_rating
FROM product JOIN rated ON category IS NOT DISTINCT FROM name GROUP BY category, n_ratings, mean_rating"""
