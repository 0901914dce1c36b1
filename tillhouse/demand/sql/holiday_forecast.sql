WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, units FROM shelf_days
), paired AS (
    SELECT * FROM (SELECT store_id, sku, sale_date + 364 AS sale_date, units AS earlier FROM days)
    LEFT JOIN days USING (store_id, sku, sale_date)
), growth AS (
    SELECT store_id, sku, sum(units) / nullif(sum(earlier), 0) AS ratio FROM paired
    WHERE sale_date BETWEEN DATE '2026-10-18' AND DATE '2026-11-14' AND units IS NOT NULL GROUP BY ALL
)
SELECT store_id, sku, sale_date, coalesce(ratio, 1) AS scale, earlier * scale AS forecast, units AS actual
FROM paired LEFT JOIN growth USING (store_id, sku)
WHERE sale_date BETWEEN DATE '2026-11-15' AND DATE '2026-11-30'
