WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, on_hand, dense_rank() OVER (PARTITION BY store_id ORDER BY sale_date) AS n
    FROM shelf_days
), runs AS (
    SELECT store_id, sku, on_hand, min(sale_date) AS start_date, max(n) + 1 AS n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY store_id, sku, on_hand ORDER BY n) AS run FROM days)
    WHERE on_hand IS NOT NULL
    GROUP BY store_id, sku, on_hand, run
)
SELECT store_id, sku, on_hand, start_date, end_date
FROM runs LEFT JOIN (SELECT DISTINCT store_id, n, sale_date AS end_date FROM days) USING (store_id, n)
