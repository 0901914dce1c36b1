WITH believed AS (
    SELECT DISTINCT ON (layer, sku, batch, effective_date) layer, sku, batch, effective_date AS start_date, price_cents
    FROM (SELECT *, unnest(generate_series(feed_batch, (SELECT max(feed_batch) FROM price_feed))) AS batch
          FROM price_feed)
    ORDER BY feed_batch DESC, price_cents DESC
), spans AS (
    SELECT *, lead(start_date) OVER (PARTITION BY layer, sku, batch ORDER BY start_date) AS end_date
    FROM (SELECT * FROM believed
          QUALIFY price_cents IS DISTINCT FROM lag(price_cents) OVER (PARTITION BY layer, sku, batch ORDER BY start_date))
), runs AS (
    SELECT *, batch - row_number() OVER (PARTITION BY layer, sku, price_cents, start_date, end_date ORDER BY batch) AS run
    FROM spans
)
SELECT layer, sku, price_cents, start_date, end_date, min(batch)::INT AS from_batch,
       nullif(max(batch), (SELECT max(feed_batch) FROM price_feed))::INT + 1 AS to_batch
FROM runs
GROUP BY layer, sku, price_cents, start_date, end_date, run
