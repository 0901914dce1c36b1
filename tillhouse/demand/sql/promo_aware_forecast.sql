WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, isodow(sale_date) AS weekday, on_promo, units FROM shelf_days
), history AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku ORDER BY sale_date DESC) AS back
    FROM days WHERE sale_date < DATE '2026-11-17'
), ratios AS (
    SELECT store_id, sku, p.units / avg(o.units) AS ratio
    FROM history p JOIN history o USING (store_id, sku)
    WHERE p.on_promo AND NOT o.on_promo AND abs(p.sale_date - o.sale_date) = 7
    GROUP BY store_id, sku, p.sale_date, p.units HAVING avg(o.units) > 0
)
SELECT store_id, sku, sale_date, on_promo, coalesce(mean_ratio, 1) AS lift, base * if(on_promo, lift, 1) AS forecast,
       units AS actual
FROM days
LEFT JOIN (SELECT store_id, sku, avg(ratio) AS mean_ratio FROM ratios GROUP BY ALL) USING (store_id, sku)
LEFT JOIN (SELECT store_id, sku, weekday, avg(units) AS base FROM history WHERE back <= 28 AND NOT on_promo GROUP BY ALL)
    USING (store_id, sku, weekday)
WHERE sale_date BETWEEN DATE '2026-11-17' AND DATE '2026-11-30'
