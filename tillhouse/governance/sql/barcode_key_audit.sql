WITH sold AS (
    SELECT DISTINCT * FROM scans WHERE NOT voided
), codes AS (
    SELECT barcode, count(sku) AS listings, min(sku) AS first_sku, max(sku) AS last_sku
    FROM (SELECT barcode FROM sold UNION SELECT barcode FROM products) LEFT JOIN products USING (barcode)
    WHERE barcode IS NOT NULL GROUP BY barcode HAVING listings <> 1
)
SELECT barcode, if(listings = 0, 'orphan', 'duplicate') AS problem, listings, first_sku, last_sku,
       count(scan_id) AS scans, coalesce(sum(qty::BIGINT * unit_cents), 0)::BIGINT AS true_cents,
       count(scan_id) * listings AS joined_rows, if(listings = 0, 0, true_cents * (listings - 1)) AS overcount_cents
FROM codes LEFT JOIN sold USING (barcode)
GROUP BY barcode, listings, first_sku, last_sku
