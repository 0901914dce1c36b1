SELECT DISTINCT store_id, file_version, sku, price_cents
FROM price_files
QUALIFY file_version = max(file_version) OVER (PARTITION BY store_id)
