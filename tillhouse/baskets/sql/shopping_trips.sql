WITH paused AS (
    SELECT loyalty_id, scanned_at,
           scanned_at > lag(scanned_at) OVER (PARTITION BY loyalty_id ORDER BY scanned_at) + INTERVAL 45 MINUTE AS pause
    FROM (SELECT DISTINCT * FROM scans WHERE loyalty_id IS NOT NULL)
), numbered AS (
    SELECT *, (1 + sum(if(pause, 1, 0)) OVER (PARTITION BY loyalty_id ORDER BY scanned_at))::INT AS trip_no FROM paused
)
SELECT loyalty_id, trip_no, min(scanned_at) AS first_scan, max(scanned_at) AS last_scan, count(*) AS scans
FROM numbered
GROUP BY ALL
