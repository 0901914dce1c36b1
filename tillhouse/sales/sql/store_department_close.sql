SELECT store_id, department, count(*) AS lines, sum(qty)::BIGINT AS units,
       (sum(qty::BIGINT * coalesce(unit_cents, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS net_sales
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) LEFT JOIN products USING (sku)
GROUP BY ALL
