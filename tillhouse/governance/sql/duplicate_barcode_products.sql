SELECT sku, barcode, min(sku) OVER (PARTITION BY barcode) AS kept_sku
FROM products
WHERE barcode IS NOT NULL
QUALIFY sku <> kept_sku
