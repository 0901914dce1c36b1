WITH prices AS (
    SELECT DISTINCT store_id, sku, price_cents, on_promo, region
    FROM price_files LEFT JOIN stores USING (store_id)
    QUALIFY file_version = max(file_version) OVER (PARTITION BY store_id)
)
SELECT * FROM prices WHERE (region = 'north' OR region = 'south' AND on_promo OR store_id = 'S999999') IS NOT TRUE
