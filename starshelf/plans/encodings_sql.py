"""DuckDB SQL for the title and category queries that require no model training."""

TITLE_TOKENS = """
SELECT asin, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token
FROM (SELECT asin, string_split(lower(title), ' ') AS tokens FROM product_processed)"""

TITLE_VOCABULARY = f"""
SELECT token AS word, count(*) AS n_occurrences, count(DISTINCT asin) AS n_titles
FROM ({TITLE_TOKENS}) GROUP BY token HAVING count(*) >= 100"""

CATEGORY_ONE_HOT = """
WITH level AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
           count(*) OVER () AS n_levels
    FROM product_processed WHERE category IS NOT NULL GROUP BY category
)
SELECT asin, category, category_index,
       list_transform(range(n_levels), lambda i: (i = category_index)::DOUBLE) AS one_hot
FROM product_processed JOIN level USING (category)"""
