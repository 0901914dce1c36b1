WITH lists AS (
    SELECT DISTINCT store_id, sku, price_cents, on_promo, cost_cents
    FROM price_files SEMI JOIN stores USING (store_id)
    QUALIFY file_version = max(file_version) OVER (PARTITION BY store_id)
)
SELECT store_id, 'buyer' AS role, sku, price_cents, on_promo, cost_cents,
       (round(1000 * (price_cents::BIGINT - cost_cents) / nullif(price_cents, 0)) / 10)::DECIMAL(14, 1) AS margin_pct
FROM lists
UNION ALL
SELECT store_id, 'clerk', sku, price_cents, on_promo, NULL, NULL FROM lists
