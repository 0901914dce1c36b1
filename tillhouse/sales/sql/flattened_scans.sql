SELECT DISTINCT scan_id AS scans_scan_id, sku AS scans_sku, qty AS scans_qty,
       sku AS products_sku, aisle AS products_aisle, facings AS products_facings
FROM scans JOIN products USING (sku)
WHERE NOT voided
