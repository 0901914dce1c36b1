WITH store_days AS (
    SELECT store_id, sum(units::BIGINT * coalesce(price_cents, 0))::DOUBLE AS revenue,
           [max(max_temp_c) FILTER (isfinite(max_temp_c)), max(foot_traffic), avg(on_promo::INT)] AS readings
    FROM (SELECT DISTINCT * FROM shelf_days) GROUP BY store_id, sale_date
), days AS (
    SELECT * FROM (SELECT store_id, unnest(['max_temp_c', 'foot_traffic', 'promo_share']) AS driver, revenue AS x,
                          unnest(readings) AS y FROM store_days)
    WHERE y IS NOT NULL
)
SELECT store_id, driver, sqrt(count(*))::BIGINT AS segment_size,
       sum(sign(a.x - b.x) * sign(a.y - b.y)) / nullif(sqrt(count_if(a.x <> b.x) * count_if(a.y <> b.y)), 0) AS tau
FROM days a JOIN days b USING (store_id, driver)
GROUP BY store_id, driver
