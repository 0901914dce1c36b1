WITH scored AS (
    SELECT organic, health_score AS score, health_score >= 70 AS healthy,
           CASE nutri_grade WHEN 'a' THEN 90 WHEN 'b' THEN 75 WHEN 'c' THEN 55 WHEN 'd' THEN 38 ELSE 22 END AS guess
    FROM products WHERE health_score >= 0
), classes AS (
    SELECT class, bool_or(organic = class OR healthy = class) AS occurs,
           coalesce(avg((healthy = class)::INT) FILTER (organic = class), 0) AS p,
           coalesce(avg((organic = class)::INT) FILTER (healthy = class), 0) AS r,
           avg((organic = healthy)::INT) AS a, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([true, false]) AS class FROM scored WHERE organic IS NOT NULL) GROUP BY class
)
SELECT 'binary' AS task, unnest(['precision', 'recall', 'accuracy', 'f1_score']) AS metric,
       unnest([avg(p), avg(r), avg(a), avg(f)]) AS value
FROM classes WHERE class
UNION ALL
SELECT 'macro', unnest(['precision', 'recall', 'accuracy', 'f1_score']), unnest([avg(p), avg(r), avg(a), avg(f)])
FROM classes WHERE occurs
UNION ALL
SELECT 'regression',
       unnest(['mean_absolute_error', 'mean_squared_error', 'mean_squared_log_error', 'median_absolute_error',
               'r2_score', 'explained_variance']),
       unnest([avg(abs(score - guess)), avg((score - guess) ^ 2), avg(ln((1 + score) / (1 + guess)) ^ 2),
               median(abs(score - guess)), 1 - avg((score - guess) ^ 2) / nullif(var_pop(score), 0),
               1 - var_pop(score - guess) / nullif(var_pop(score), 0)])
FROM scored
