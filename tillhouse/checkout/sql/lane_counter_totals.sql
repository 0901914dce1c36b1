WITH steps AS (
    SELECT *, scan_counter - lag(scan_counter) OVER (PARTITION BY store_id, lane ORDER BY read_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM lane_events WHERE scan_counter IS NOT NULL)
)
SELECT store_id, lane, count(*) AS readings, count(*) FILTER (step < 0) AS resets,
       sum(step) FILTER (step >= 0)::BIGINT AS items_scanned, max(step) FILTER (step >= 0) AS peak_items,
       max(scan_counter) - min(scan_counter) AS naive_max_minus_min
FROM steps
GROUP BY ALL
