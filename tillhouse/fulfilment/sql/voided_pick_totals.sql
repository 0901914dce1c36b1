WITH orders AS (
    SELECT DISTINCT order_id, CASE WHEN coalesce(voids, 0) BETWEEN 0 AND len(picks)
                                   THEN picks[1:len(picks) - coalesce(voids, 0)] END AS kept
    FROM web_orders
), priced AS (
    SELECT order_id, sum(price_cents) AS cents, count(*) - count(price_cents) AS unpriced
    FROM (SELECT order_id, unnest(kept) AS sku FROM orders) LEFT JOIN products USING (sku) GROUP BY ALL
)
SELECT order_id, kept, len(kept)::INT AS items, if(kept IS NULL, NULL, coalesce(cents, 0))::BIGINT AS total_cents,
       if(kept IS NULL, NULL, coalesce(unpriced, 0))::INT AS unknown_items
FROM orders LEFT JOIN priced USING (order_id)
