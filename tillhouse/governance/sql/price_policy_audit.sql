WITH prices AS (
    SELECT DISTINCT store_id, sku, price_cents, on_promo, region
    FROM price_files LEFT JOIN stores USING (store_id)
    QUALIFY file_version = max(file_version) OVER (PARTITION BY store_id)
), opened AS (
    SELECT 'north_stores' AS scope, * FROM prices WHERE region = 'north'
    UNION ALL SELECT 'south_promos', * FROM prices WHERE region = 'south' AND on_promo
    UNION ALL SELECT 'closed_store', * FROM prices WHERE store_id = 'S999999'
), visible AS (
    SELECT DISTINCT * EXCLUDE (scope) FROM opened
), members AS (
    SELECT * FROM opened
    UNION ALL SELECT 'visible', * FROM visible
    UNION ALL SELECT 'uncovered', * FROM (SELECT * FROM prices EXCEPT SELECT * FROM visible)
)
SELECT scope, count(sku) AS n_rows, count(DISTINCT store_id) AS n_stores,
       n_rows = 0 AND scope NOT IN ('visible', 'uncovered') AS dead
FROM (SELECT unnest(['north_stores', 'south_promos', 'closed_store', 'visible', 'uncovered']) AS scope)
LEFT JOIN members USING (scope)
GROUP BY scope
