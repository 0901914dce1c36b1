WITH lines AS (
    SELECT store_id, basket_id, sku, qty, price_cents, scanned_at::DATE AS sale_date, qty::BIGINT * price_cents AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) JOIN products USING (sku)
), by_day AS (
    SELECT store_id, sum(cents)::BIGINT AS revenue, avg(cents) AS avg_daily_revenue,
           max(cents)::BIGINT AS best_day_revenue, avg(cents) FILTER (isodow(sale_date) > 5) AS avg_weekend_day_revenue
    FROM (SELECT store_id, sale_date, sum(cents) AS cents FROM lines GROUP BY ALL) GROUP BY ALL
), by_basket AS (
    SELECT store_id, avg(cents) AS avg_basket_value, avg(items) AS avg_items_per_basket
    FROM (SELECT store_id, basket_id, sum(cents) AS cents, sum(qty) AS items FROM lines GROUP BY ALL) GROUP BY ALL
), by_sku AS (
    SELECT store_id, avg(price_cents) AS avg_shelf_price
    FROM (SELECT DISTINCT store_id, sku, price_cents FROM lines) GROUP BY ALL
), by_line AS (
    SELECT store_id, avg(price_cents) AS naive_avg_shelf_price FROM lines GROUP BY ALL
)
SELECT * FROM by_day JOIN by_basket USING (store_id) JOIN by_sku USING (store_id) JOIN by_line USING (store_id)
