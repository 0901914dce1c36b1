SELECT store_id, time_bucket(INTERVAL 30 MINUTE, scanned_at, TIMESTAMP '2000-01-01 00:15:00') AS slot_start,
       count(*) AS scans, sum(qty)::BIGINT AS units, sum(qty::BIGINT * coalesce(unit_cents, 0))::BIGINT AS revenue_cents
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
GROUP BY ALL
