WITH store_days AS (
    SELECT store_id, sale_date, unnest(['units', 'revenue_cents', 'foot_traffic']) AS target,
           unnest([sum(units), sum(units::BIGINT * coalesce(price_cents, 0)), max(foot_traffic)])::BIGINT AS actual
    FROM (SELECT DISTINCT * FROM shelf_days) GROUP BY store_id, sale_date
), history AS (
    SELECT * FROM store_days WHERE sale_date < DATE '2026-11-17'
    QUALIFY row_number() OVER (PARTITION BY store_id, target ORDER BY sale_date DESC) <= 28
), forecasts AS (
    SELECT store_id, target, ahead AS sale_date, avg(actual) FILTER (isodow(h.sale_date) = isodow(ahead)) AS forecast
    FROM (SELECT *, DATE '2026-11-17' + unnest(range(14))::INT AS ahead FROM history) h
    GROUP BY store_id, target, ahead
)
SELECT store_id, target, sale_date, forecast, actual
FROM forecasts LEFT JOIN store_days USING (store_id, target, sale_date)
