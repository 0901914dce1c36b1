WITH days AS (
    SELECT DISTINCT store_id, sku, sale_date, units, isodow(sale_date) AS weekday, sale_date >= DATE '2026-11-02' AS post
    FROM shelf_days
), effects AS (
    SELECT store_id, sku, count(*) FILTER (post) AS post_days, sum(usual) FILTER (post) AS expected_units,
           sum(units) FILTER (post) - expected_units AS absolute_effect,
           stddev_samp(units - usual) FILTER (NOT post) AS sigma
    FROM days LEFT JOIN (SELECT store_id, sku, weekday, avg(units) AS usual FROM days WHERE NOT post GROUP BY ALL)
        USING (store_id, sku, weekday)
    GROUP BY store_id, sku HAVING sigma > 0 AND post_days > 0 AND count(usual) = count(*)
), tested AS (
    -- The normal density is integrated from 0 to z by Simpson's rule.
    SELECT *, least(abs(absolute_effect) / sigma / sqrt(post_days), 9) / 1000 AS h,
           1 - 2 * h / 3 / sqrt(2 * pi()) * list_sum(list_transform(
               generate_series(0, 1000), lambda i: if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * exp(-0.5 * (i * h) ^ 2))) AS p
    FROM effects
)
SELECT store_id, sku, post_days, expected_units, absolute_effect,
       absolute_effect / nullif(expected_units, 0) AS relative_effect, round(p, 4) AS p_value,
       CASE WHEN p >= 0.05 THEN 'no effect' WHEN absolute_effect > 0 THEN 'lift' ELSE 'drop' END AS verdict
FROM tested
