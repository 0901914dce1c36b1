WITH levels AS (
    SELECT store_id, sku, sale_date, units, avg(units) OVER seven AS level
    FROM (SELECT DISTINCT * FROM shelf_days)
    WINDOW seven AS (PARTITION BY store_id, sku ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER seven = 7
)
SELECT store_id, sku, 7 * regr_slope(level, sale_date - DATE '2026-01-01') AS slope_per_week,
       CASE WHEN round(slope_per_week, 9) >= 1.5 THEN 'growing' WHEN round(slope_per_week, 9) <= -1.5 THEN 'declining'
            ELSE 'flat' END AS trend,
       list_avg(arg_min(level, sale_date, 7)) AS first_week_avg, list_avg(arg_max(level, sale_date, 7)) AS last_week_avg
FROM levels
GROUP BY store_id, sku
HAVING count(*) >= 2
