"""DuckDB SQL fragments shared by the reference queries.

The SQL favours readability over scalability and serves as an independent check of the Spark plans.
"""

_VOTE_PAIR_PATTERN = r"\[ *([0-9]{1,9}) *, *([0-9]{1,9}) *\]"

# Parse the vote counts and review year from the string columns ``helpful`` and ``review_time``.
VOTES_AND_YEAR = f"""
    CASE WHEN regexp_full_match(helpful, '{_VOTE_PAIR_PATTERN}')
         THEN regexp_extract(helpful, '{_VOTE_PAIR_PATTERN}', 1)::INT END AS helpful_votes,
    CASE WHEN regexp_full_match(helpful, '{_VOTE_PAIR_PATTERN}')
         THEN regexp_extract(helpful, '{_VOTE_PAIR_PATTERN}', 2)::INT END AS total_votes,
    CASE WHEN regexp_full_match(right(review_time, 4), '[0-9]{{4}}')
         THEN right(review_time, 4)::INT END AS review_year"""

REVIEW_CTE = f"""
review AS (
    SELECT * REPLACE (if(isnan(overall), NULL, overall) AS overall,
                      if(isnan(unix_review_time), NULL, unix_review_time) AS unix_review_time),
           {VOTES_AND_YEAR}
    FROM reviews
)"""

PRODUCT_CTE = """
product AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price),
           categories[1][1] AS first_category, nullif(categories[1][1], '') AS category
    FROM products
)"""

# ``listing`` has one row per list in ``related``; ``link`` has one row per non-null list element.
LINK_CTE = """
listing AS (
    SELECT asin, unnest(map_keys(related)) AS relation, unnest(map_values(related)) AS targets FROM products
), link AS (
    SELECT * FROM (
        SELECT asin, relation, (generate_subscripts(targets, 1) - 1)::INT AS position,
               unnest(targets) AS target
        FROM listing
    ) WHERE target IS NOT NULL
)"""

PROFILE_MEASURES = """
    count(*) AS number_products_rated, avg(overall) AS avg_ratings, min(review_year) AS reviewing_since,
    coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes,
    coalesce(sum(total_votes), 0)::BIGINT AS total_votes"""


def feature_stats_sql(feature: str) -> str:
    """Return SQL for the mean, sample variance and null count of a feature."""
    return f"""avg({feature}) AS mean_{feature}, var_samp({feature}) AS variance_{feature},
               count(*) - count({feature}) AS num_nulls_{feature}"""


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over rows with both values; null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
