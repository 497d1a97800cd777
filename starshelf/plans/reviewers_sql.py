"""The reviewer queries in DuckDB SQL."""

from starshelf.plans.common_sql import PROFILE_MEASURES, REVIEW_CTE

_PROFILES = f"""
SELECT reviewer_id, {PROFILE_MEASURES} FROM review WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""

_MEASURES = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)

# Summary statistics for each profile measure. Requires a relation named ``review``.
MEASURE_DISTRIBUTIONS = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
           max(v) AS max
    FROM (SELECT {measure}::DOUBLE AS v FROM ({_PROFILES}))""" for measure in _MEASURES)

REVIEWER_PROFILES = f"WITH {REVIEW_CTE} {_PROFILES}"

REVIEWER_SUMMARY = f"WITH {REVIEW_CTE} {MEASURE_DISTRIBUTIONS}"

REVIEWER_FIRST_YEAR = f"""
WITH {REVIEW_CTE}
SELECT reviewer_id, (floor(min(unix_review_time) / 31536000) + 1970)::INT AS epoch_year,
       min(review_year) AS text_year, epoch_year <> text_year AS years_differ
FROM review WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id"""

REVIEWER_COHORTS = f"""
WITH {REVIEW_CTE},
dated AS (SELECT * FROM review WHERE reviewer_id IS NOT NULL AND review_year IS NOT NULL),
member AS (SELECT reviewer_id, min(review_year) AS reviewing_since FROM dated GROUP BY reviewer_id),
cohort AS (SELECT reviewing_since, count(*) AS size FROM member GROUP BY reviewing_since)
SELECT reviewing_since, review_year, count(DISTINCT reviewer_id) AS n_reviewers, count(*) AS n_reviews,
       avg(overall) AS mean_rating, n_reviewers / size AS active_share
FROM dated JOIN member USING (reviewer_id) JOIN cohort USING (reviewing_since)
GROUP BY reviewing_since, review_year, size"""

REPEATED_REVIEWS = f"""
WITH {REVIEW_CTE}
SELECT reviewer_id, asin, count(*) AS n_reviews, count(DISTINCT review) AS n_versions,
       min(overall) AS min_rating, max(overall) AS max_rating
FROM review WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewer_id, asin HAVING count(*) > 1"""
