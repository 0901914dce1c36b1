WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, isodow(sale_date) AS weekday, units::BIGINT AS units FROM shelf_days
), last_week AS (
    SELECT store_id, sku, weekday, arg_max(units, sale_date) AS forecast
    FROM (SELECT * FROM days WHERE sale_date < DATE '2026-11-17'
          QUALIFY row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) <= 7)
    GROUP BY ALL
)
SELECT store_id, sku, count(*) AS days, avg(abs(units - forecast)) AS mae, sqrt(avg((units - forecast) ^ 2)) AS rmse,
       100 * avg(abs(units - forecast) / nullif(greatest(units, 0), 0)) AS mape,
       100 * sum(abs(units - forecast)) / nullif(sum(units), 0) AS wape, avg(units) AS mean_actual
FROM days JOIN last_week USING (store_id, sku, weekday)
WHERE sale_date BETWEEN DATE '2026-11-17' AND DATE '2026-11-30'
GROUP BY ALL
