SELECT time_bucket(INTERVAL 30 MINUTE, scanned_at, TIMESTAMP '2000-01-01 00:15:00') AS slot_start, count(*) AS scans,
       (round(10 * sum(health_score) / count(health_score)) / 10)::DECIMAL(12, 1) AS avg_health_score,
       (round(1000 * count(*) FILTER (health_score >= 70) / count(*)) / 10)::DECIMAL(4, 1) AS pct_healthy
FROM (SELECT DISTINCT * FROM scans) LEFT JOIN products USING (sku)
GROUP BY ALL
