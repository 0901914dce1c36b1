WITH sold AS (
    SELECT DISTINCT scan_id, barcode, qty::BIGINT * unit_cents AS cents FROM scans WHERE NOT voided
)
SELECT (SELECT count(*) FROM sold) AS scans, (SELECT coalesce(sum(cents), 0) FROM sold)::BIGINT AS true_cents,
       count(*) AS joined_rows, coalesce(sum(cents), 0)::BIGINT AS joined_cents
FROM sold JOIN products USING (barcode)
