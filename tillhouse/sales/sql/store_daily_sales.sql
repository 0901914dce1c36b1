SELECT store_id, scanned_at::DATE AS scan_date, count(*) AS scan_lines, sum(qty)::BIGINT AS units,
       sum(qty::BIGINT * coalesce(unit_cents, 0))::BIGINT AS sales_cents
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND scanned_at >= TIMESTAMP '2026-11-02')
GROUP BY ALL
