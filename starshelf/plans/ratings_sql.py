"""The rating queries in DuckDB SQL."""

from starshelf.plans.common_sql import PRODUCT_CTE, REVIEW_CTE, feature_stats_sql

PRODUCT_RATINGS = f"""
WITH {REVIEW_CTE},
rated AS (SELECT asin, avg(overall) AS mean_rating, count(overall) AS count_rating FROM review GROUP BY asin)
SELECT asin, mean_rating, count_rating FROM products LEFT JOIN rated USING (asin)"""

PRODUCT_RATING_STATS = f"""
SELECT count(*) AS count_total, {feature_stats_sql("mean_rating")}, {feature_stats_sql("count_rating")}
FROM ({PRODUCT_RATINGS})"""

PRODUCT_RATING_COUNTS = f"""
WITH {REVIEW_CTE}
SELECT asin, count(*) AS n_reviews, count(overall) AS n_ratings,
       count(*) FILTER (overall = 1) AS stars_1, count(*) FILTER (overall = 2) AS stars_2,
       count(*) FILTER (overall = 3) AS stars_3, count(*) FILTER (overall = 4) AS stars_4,
       count(*) FILTER (overall = 5) AS stars_5
FROM review WHERE asin IS NOT NULL GROUP BY asin"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {PRODUCT_CTE}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY mean_rating DESC, count_rating DESC, asin))::INT
           AS rank,
       asin, mean_rating, count_rating
FROM product JOIN ({PRODUCT_RATINGS}) USING (asin)
WHERE category IS NOT NULL AND count_rating >= 5 QUALIFY rank <= 10"""

_OFFSET_ITERATIONS = ",".join(f"""
    product_{i} AS (
        SELECT asin, count(*) AS count_rating, avg(overall) AS mean_rating,
               sum(overall - (FROM overall_mean) - shift) / (count(*) + 5) AS shift
        FROM rating JOIN reviewer_{i - 1} USING (reviewer_id) GROUP BY asin
    ), reviewer_{i} AS (
        SELECT reviewer_id, sum(overall - (FROM overall_mean) - shift) / (count(*) + 5) AS shift
        FROM rating JOIN product_{i} USING (asin) GROUP BY reviewer_id
    )""" for i in range(1, 11))

BIAS_ADJUSTED_RATINGS = f"""
WITH {REVIEW_CTE},
rating AS (SELECT * FROM review WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL),
overall_mean AS (SELECT avg(overall) FROM rating),
reviewer_0 AS (SELECT DISTINCT reviewer_id, 0::DOUBLE AS shift FROM rating),
{_OFFSET_ITERATIONS}
SELECT asin, count_rating, mean_rating, (FROM overall_mean) + shift AS adjusted_rating FROM product_10"""

_ELIGIBLE_CTE = f"""{REVIEW_CTE}, {PRODUCT_CTE},
eligible AS (
    SELECT reviewer_id, asin, unix_review_time, overall, price, category
    FROM review JOIN product USING (asin) WHERE overall IS NOT NULL AND unix_review_time IS NOT NULL
)"""

REVIEW_FEATURE_TABLE = f"""
WITH {_ELIGIBLE_CTE}
SELECT *, count(*) OVER by_product AS product_prior_count, avg(overall) OVER by_product AS product_prior_mean,
       count(reviewer_id) OVER by_reviewer AS reviewer_prior_count,
       CASE WHEN reviewer_id IS NOT NULL THEN avg(overall) OVER by_reviewer END AS reviewer_prior_mean
FROM eligible
WINDOW by_product AS (PARTITION BY asin ORDER BY unix_review_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       by_reviewer AS (PARTITION BY reviewer_id ORDER BY unix_review_time
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)"""

RATING_BASELINE_RMSE = f"""
WITH {_ELIGIBLE_CTE},
train AS (SELECT * FROM eligible WHERE unix_review_time < 1704067200),
test AS (
    SELECT overall, (SELECT avg(overall) FROM train) AS by_all, by_product, by_reviewer
    FROM eligible
    LEFT JOIN (SELECT asin, avg(overall) AS by_product FROM train GROUP BY ALL) USING (asin)
    LEFT JOIN (SELECT reviewer_id, avg(overall) AS by_reviewer FROM train GROUP BY ALL) USING (reviewer_id)
    WHERE unix_review_time >= 1704067200
)
SELECT 'global_mean' AS predictor, count(*) AS test_rows, 0::BIGINT AS n_fallback,
       sqrt(avg((overall - by_all) ** 2)) AS rmse FROM test
UNION ALL
SELECT 'product_mean', count(*), count(*) - count(by_product),
       sqrt(avg((overall - coalesce(by_product, by_all)) ** 2)) FROM test
UNION ALL
SELECT 'reviewer_mean', count(*), count(*) - count(by_reviewer),
       sqrt(avg((overall - coalesce(by_reviewer, by_all)) ** 2)) FROM test"""
