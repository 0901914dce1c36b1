WITH reported AS (
    SELECT *, count(*) FILTER (NOT on_promo) OVER (PARTITION BY store_id, sku ORDER BY sale_date) AS run
    FROM (SELECT DISTINCT store_id, sku, sale_date, units, on_promo FROM shelf_days)
),
windows AS (
    SELECT store_id, sku, opening AS promo_start, unnest(['before', 'during', 'after']) AS phase,
           unnest([opening - 14, opening, closing + 1]) AS begin_date,
           unnest([opening - 1, closing, closing + 14]) AS end_date
    FROM (SELECT store_id, sku, run, min(sale_date) AS opening, max(sale_date) AS closing
          FROM reported WHERE on_promo GROUP BY ALL)
)
SELECT w.*, count(units) AS days, min(units) AS min_units, max(units) AS max_units, avg(units) AS avg_units,
       if(count(units) = 1, 0, stddev_samp(units)) AS sample_stddev, stddev_pop(units) AS population_stddev
FROM windows w
LEFT JOIN reported r ON r.store_id = w.store_id AND r.sku = w.sku AND sale_date BETWEEN begin_date AND end_date
GROUP BY ALL
