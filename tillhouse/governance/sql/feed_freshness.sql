WITH feeds AS (
    SELECT 'scans' AS feed, 15 AS allowed, store_id, scanned_at AS happened_at, loaded_at FROM scans
    UNION ALL SELECT 'deliveries', 120, store_id, sent_at, loaded_at FROM drop_files WHERE path LIKE 'asn/%'
    UNION ALL SELECT 'price_tags', 30, store_id, sent_at, loaded_at FROM price_files
)
SELECT feed, store_id, count(*) AS n_rows, count(*) FILTER (delay > allowed) AS late_rows, max(delay) AS max_delay_min
FROM (SELECT *, date_sub('minute', happened_at, loaded_at) AS delay FROM feeds)
GROUP BY ALL
