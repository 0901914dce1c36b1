WITH store_days AS (
    SELECT store_id, sum(units::BIGINT * coalesce(price_cents, 0))::DOUBLE AS revenue,
           [max(max_temp_c) FILTER (isfinite(max_temp_c)), max(foot_traffic), avg(on_promo::INT)] AS readings
    FROM (SELECT DISTINCT * FROM shelf_days) GROUP BY store_id, sale_date
), pairs AS (
    SELECT * FROM (SELECT store_id, unnest(['max_temp_c', 'foot_traffic', 'promo_share']) AS driver, revenue AS x,
                          unnest(readings) AS y FROM store_days)
    WHERE y IS NOT NULL
), methods AS (
    SELECT 'PEARSON' AS method, * FROM pairs
    UNION ALL
    SELECT 'SPEARMAN', store_id, driver,
           rank() OVER (PARTITION BY store_id, driver ORDER BY x) + (count(*) OVER (PARTITION BY store_id, driver, x) - 1) / 2,
           rank() OVER (PARTITION BY store_id, driver ORDER BY y) + (count(*) OVER (PARTITION BY store_id, driver, y) - 1) / 2
    FROM pairs
    UNION ALL
    SELECT 'SPEARMAN_NO_DIMS', store_id, driver,
           rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2,
           rank() OVER (PARTITION BY driver ORDER BY y) + (count(*) OVER (PARTITION BY driver, y) - 1) / 2
    FROM pairs
)
SELECT method, store_id, driver, count(*) AS segment_size,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM methods
GROUP BY GROUPING SETS ((method, store_id, driver), (method, driver))
HAVING method <> 'SPEARMAN_NO_DIMS' OR grouping(store_id) = 1
