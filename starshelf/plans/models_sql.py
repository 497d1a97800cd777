"""DuckDB SQL for the model queries that require no training."""

FEATURE_VECTOR_SUMMARY = """
WITH example AS (
    SELECT 'train' AS dataset, features FROM ml_features_train
    UNION ALL
    SELECT 'test', features FROM ml_features_test
), element AS (
    SELECT dataset, (generate_subscripts(features, 1) - 1)::INT AS position, unnest(features) AS raw
    FROM example
)
SELECT dataset, position, count(v) AS n_values, avg(v) AS mean, var_samp(v) AS variance,
       min(v) AS min, max(v) AS max
FROM (SELECT *, if(isnan(raw), NULL, raw) AS v FROM element) GROUP BY dataset, position"""
