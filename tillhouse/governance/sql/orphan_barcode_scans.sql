SELECT DISTINCT scan_id, barcode
FROM scans ANTI JOIN products USING (barcode)
WHERE NOT voided AND barcode IS NOT NULL
