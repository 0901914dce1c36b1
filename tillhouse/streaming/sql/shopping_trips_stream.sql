WITH paused AS (
    SELECT loyalty_id, scanned_at,
           scanned_at > lag(scanned_at) OVER (PARTITION BY loyalty_id ORDER BY scanned_at) + INTERVAL 45 MINUTE AS pause
    FROM (SELECT DISTINCT * FROM scans WHERE loyalty_id IS NOT NULL)
)
SELECT loyalty_id, min(scanned_at) AS first_scan, max(scanned_at) AS last_scan, count(*) AS scans
FROM (SELECT *, sum(if(pause, 1, 0)) OVER (PARTITION BY loyalty_id ORDER BY scanned_at) AS trip FROM paused)
GROUP BY loyalty_id, trip
