WITH daily AS (
    SELECT store_id, sale_date, sum(units)::BIGINT AS units, isodow(sale_date)::INT AS iso_weekday,
           epoch_ms(sale_date::TIMESTAMP) AS timestamp_ms, sale_date - 7 AS week_ago,
           (sale_date - INTERVAL 1 MONTH)::DATE AS month_ago, (sale_date - INTERVAL 1 YEAR)::DATE AS year_ago
    FROM (SELECT DISTINCT * FROM shelf_days)
    GROUP BY store_id, sale_date
)
SELECT d.*, w.units AS units_week_ago, m.units AS units_month_ago, y.units AS units_year_ago
FROM daily d
LEFT JOIN daily w ON w.store_id = d.store_id AND w.sale_date = d.week_ago
LEFT JOIN daily m ON m.store_id = d.store_id AND m.sale_date = d.month_ago
LEFT JOIN daily y ON y.store_id = d.store_id AND y.sale_date = d.year_ago
