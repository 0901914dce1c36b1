WITH days AS (SELECT DISTINCT store_id, sku, sale_date, units::DOUBLE AS units FROM shelf_days),
history AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) AS age
    FROM days WHERE sale_date < DATE '2026-11-17'
),
scales AS (
    SELECT store_id, sku, avg(abs(a.units - b.units)) AS scale
    FROM history a JOIN history b USING (store_id, sku) WHERE a.sale_date = b.sale_date + 7 GROUP BY ALL
),
rivals AS (
    SELECT store_id, sku, d.sale_date, d.units, arg_min(h.units, age) FILTER (age <= 7) AS last_week,
           avg(h.units) AS four_weeks
    FROM days d JOIN history h USING (store_id, sku)
    WHERE d.sale_date BETWEEN DATE '2026-11-17' AND DATE '2026-11-30' AND age <= 28
      AND isodow(d.sale_date) = isodow(h.sale_date)
    GROUP BY ALL HAVING last_week IS NOT NULL
),
scores AS (
    SELECT store_id, sku, model, count(*) AS days, avg(abs(units - forecast)) AS mae,
           avg((units - forecast) ^ 2) AS mse,
           avg(coalesce(200 * abs(units - forecast) / nullif(abs(units) + abs(forecast), 0), 0)) AS smape
    FROM rivals UNPIVOT (forecast FOR model IN (last_week, four_weeks)) GROUP BY ALL
)
SELECT store_id, sku, own.model, own.days, own.mae, own.mse, own.smape, own.mae / nullif(scale, 0) AS mase,
       if(own.model = 'last_week', own.mae <= other.mae + 1e-9, other.mae > own.mae + 1e-9) AS chosen
FROM scores own JOIN scores other USING (store_id, sku) LEFT JOIN scales USING (store_id, sku)
WHERE own.model <> other.model
