WITH days AS (
    SELECT DISTINCT * FROM shelf_days
), recent AS (
    SELECT store_id, sku, sum(units) AS sold FROM days
    WHERE sale_date BETWEEN DATE '2026-11-23' AND DATE '2026-11-29' GROUP BY ALL
)
SELECT store_id, sku, sell_by, on_hand, (sell_by - sale_date)::INT AS days_left,
       (coalesce(sold, 0) / 7)::DECIMAL(14, 2) AS per_day,
       floor(coalesce(sold, 0) * greatest(days_left, 0) / 7)::BIGINT AS expected_to_sell,
       CASE WHEN days_left < 0 THEN 'pull' WHEN on_hand <= expected_to_sell THEN 'keep'
            WHEN days_left <= 1 THEN '50% off' ELSE '25% off' END AS action
FROM days LEFT JOIN recent USING (store_id, sku)
WHERE sale_date = DATE '2026-11-30' AND on_hand IS NOT NULL AND sell_by <= DATE '2026-12-03'
