WITH sales AS (
    SELECT sku, scanned_at::DATE AS sale_date, sum(qty)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND sku IS NOT NULL)
    GROUP BY ALL
)
SELECT s.sku, sale_date, units,
       first(price_cents ORDER BY effective_date DESC, feed_batch DESC, price_cents DESC)
           FILTER (feed_batch <= sale_date - DATE '2026-10-01') AS then_cents,
       first(price_cents ORDER BY effective_date DESC, feed_batch DESC, price_cents DESC) AS now_cents,
       then_cents IS DISTINCT FROM now_cents AS revised
FROM sales s LEFT JOIN price_feed f ON f.sku = s.sku AND layer = 'chain' AND effective_date <= sale_date
GROUP BY s.sku, sale_date, units
