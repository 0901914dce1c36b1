WITH dated AS (
    SELECT DISTINCT ON (layer, sku, effective_date) * FROM price_feed ORDER BY feed_batch DESC, price_cents DESC
)
SELECT layer, sku, effective_date, price_cents, lead(price_cents) OVER newest_first AS previous_cents,
       count(*) OVER (PARTITION BY layer, sku) AS changes
FROM dated
WINDOW newest_first AS (PARTITION BY layer, sku ORDER BY effective_date DESC)
QUALIFY row_number() OVER newest_first = 1
