"""DuckDB SQL for the related-product graph queries."""

from starshelf.plans.common_sql import LINK_CTE, PRODUCT_CTE, feature_stats_sql
from starshelf.plans.ratings_sql import PRODUCT_RATINGS

RELATED_EDGES = f"WITH {LINK_CTE} SELECT *, target IN (SELECT asin FROM products) AS target_known FROM link"

ALSO_VIEWED_PRICES = f"""
WITH {PRODUCT_CTE}, {LINK_CTE},
viewed AS (
    SELECT link.asin, avg(price) AS mean_price_also_viewed
    FROM link JOIN product ON target = product.asin WHERE relation = 'also_viewed' GROUP BY link.asin
)
SELECT asin, len(related['also_viewed'])::INT AS count_also_viewed, mean_price_also_viewed
FROM products LEFT JOIN viewed USING (asin)"""

ALSO_VIEWED_STATS = f"""
SELECT count(*) AS count_total, {feature_stats_sql("mean_price_also_viewed")}, {feature_stats_sql("count_also_viewed")}
FROM ({ALSO_VIEWED_PRICES})"""

RELATED_NEIGHBOR_FEATURES = f"""
WITH {PRODUCT_CTE}, {LINK_CTE},
neighbor AS (SELECT asin AS known, price, mean_rating FROM product JOIN ({PRODUCT_RATINGS}) USING (asin))
SELECT asin, relation, len(targets)::INT AS n_listed, count(known)::INT AS n_known,
       avg(price) AS mean_neighbor_price, avg(mean_rating) AS mean_neighbor_rating
FROM listing LEFT JOIN link USING (asin, relation) LEFT JOIN neighbor ON target = known
WHERE targets IS NOT NULL GROUP BY asin, relation, n_listed"""

_VIEWED_CTE = f"""{LINK_CTE},
viewed AS (
    SELECT DISTINCT asin, target FROM link
    WHERE relation = 'also_viewed' AND target <> asin AND target IN (SELECT asin FROM products)
)"""

LINK_SHARED_REVIEWERS = f"""
WITH {_VIEWED_CTE},
audience AS (
    SELECT asin, list_distinct(list(reviewer_id)) AS people
    FROM products LEFT JOIN reviews USING (asin) GROUP BY asin
)
SELECT viewed.asin, target, len(own.people) AS n_reviewers, len(other.people) AS n_target_reviewers,
       len(list_intersect(own.people, other.people)) AS n_shared,
       n_shared / nullif(len(list_distinct(own.people || other.people)), 0) AS jaccard
FROM viewed JOIN audience own ON own.asin = viewed.asin JOIN audience other ON other.asin = target"""

CATEGORY_LINK_MATRIX = f"""
WITH {PRODUCT_CTE}, {LINK_CTE}
SELECT relation, own.category AS source_category, other.category AS target_category, count(*) AS n_links,
       count(*) / sum(count(*)) OVER (PARTITION BY relation, own.category) AS link_share
FROM link JOIN product own ON own.asin = link.asin JOIN product other ON other.asin = target
WHERE own.category IS NOT NULL AND other.category IS NOT NULL
GROUP BY relation, own.category, other.category"""

RELATED_COMPONENTS = f"""
WITH RECURSIVE {LINK_CTE},
known AS (SELECT asin, target FROM link WHERE target IN (SELECT asin FROM products)),
edge AS (SELECT asin, target FROM known UNION SELECT target, asin FROM known),
labelled(asin, component) USING KEY (asin) AS (
    SELECT asin, asin FROM products
    UNION ALL
    SELECT target, min(offer.component)
    FROM labelled offer JOIN edge USING (asin) JOIN recurring.labelled held ON held.asin = target
    WHERE offer.component < held.component GROUP BY target
)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS component_size FROM labelled"""

_PAGERANK_ITERATIONS = ",".join(f"""
    rank_{i} AS MATERIALIZED (
        SELECT asin, in_degree, out_degree, n,
               0.15 / n + 0.85 * (coalesce(inflow, 0)
                   + (SELECT coalesce(sum(score), 0) FROM rank_{i - 1} WHERE out_degree = 0) / n) AS score
        FROM rank_0 LEFT JOIN (
            SELECT target AS asin, sum(score / out_degree) AS inflow
            FROM viewed JOIN rank_{i - 1} USING (asin) GROUP BY target
        ) USING (asin)
    )""" for i in range(1, 21))

RELATED_PAGERANK = f"""
WITH {_VIEWED_CTE},
rank_0 AS MATERIALIZED (
    SELECT asin, (SELECT count(*) FROM viewed WHERE target = products.asin) AS in_degree,
           (SELECT count(*) FROM viewed WHERE viewed.asin = products.asin) AS out_degree,
           (count(*) OVER ())::DOUBLE AS n, 1 / count(*) OVER () AS score
    FROM products
), {_PAGERANK_ITERATIONS}
SELECT asin, in_degree, out_degree, score FROM rank_20"""
