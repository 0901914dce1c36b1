WITH master AS (
    SELECT DISTINCT ON (barcode) barcode, name, if(listed_on < DATE '2026-10-01', 1, 2) AS load_no
    FROM products WHERE barcode IS NOT NULL ORDER BY load_no, sku
)
SELECT barcode, 990 + 10 * row_number() OVER (ORDER BY load_no, barcode) AS product_key, name, load_no,
       count(scan_id) AS scans, coalesce(sum(qty), 0)::BIGINT AS units
FROM master LEFT JOIN (SELECT DISTINCT * FROM scans WHERE NOT voided) USING (barcode)
GROUP BY barcode, name, load_no
