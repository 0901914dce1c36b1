WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, isodow(sale_date) AS weekday, units FROM shelf_days
), usual AS (
    SELECT store_id, sku, weekday, median(units::DOUBLE) AS expected
    FROM (SELECT * FROM days WHERE sale_date < DATE '2026-11-03'
          QUALIFY row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) <= 28)
    GROUP BY ALL
)
SELECT store_id, sku, sale_date, units, expected, units / nullif(expected, 0) - 1 AS deviation,
       10 * abs(units - expected) > 3 * expected AS is_anomaly
FROM days LEFT JOIN usual USING (store_id, sku, weekday)
WHERE sale_date >= DATE '2026-11-03'
