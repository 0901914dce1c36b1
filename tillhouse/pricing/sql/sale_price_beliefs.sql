WITH believed AS (
    SELECT DISTINCT ON (sku, batch, effective_date) sku, batch, effective_date AS start_date, price_cents
    FROM (SELECT *, unnest(generate_series(feed_batch, (SELECT max(feed_batch) FROM price_feed))) AS batch
          FROM price_feed WHERE layer = 'chain')
    ORDER BY feed_batch DESC, price_cents DESC
), spans AS (
    SELECT *, lead(start_date) OVER (PARTITION BY sku, batch ORDER BY start_date) AS end_date
    FROM (SELECT * FROM believed
          QUALIFY price_cents IS DISTINCT FROM lag(price_cents) OVER (PARTITION BY sku, batch ORDER BY start_date))
), history AS (
    SELECT sku, price_cents, start_date, end_date, min(batch)::INT AS from_batch,
           nullif(max(batch), (SELECT max(feed_batch) FROM price_feed))::INT + 1 AS to_batch
    FROM (SELECT *, batch - row_number() OVER (PARTITION BY sku, price_cents, start_date, end_date ORDER BY batch) AS run
          FROM spans)
    GROUP BY sku, price_cents, start_date, end_date, run
), sales AS (
    SELECT sku, scanned_at::DATE AS sale_date, sum(qty)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND sku IS NOT NULL)
    GROUP BY ALL
)
SELECT sales.*, history.* EXCLUDE (sku)
FROM sales LEFT JOIN history
  ON sales.sku = history.sku
 AND start_date <= sale_date AND coalesce(sale_date < end_date, true)
 AND from_batch <= sale_date - DATE '2026-10-01' AND coalesce(sale_date - DATE '2026-10-01' < to_batch, true)
