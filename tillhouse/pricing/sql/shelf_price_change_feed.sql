WITH listed AS (
    SELECT store_id, file_version, sku, max(price_cents) AS price_cents,
           dense_rank() OVER (PARTITION BY store_id ORDER BY file_version)::INT AS commit_no
    FROM price_files GROUP BY store_id, file_version, sku
), paired AS (
    SELECT store_id, commit_no, sku, was, price_cents AS is_now
    FROM listed FULL JOIN (SELECT store_id, commit_no + 1 AS commit_no, sku, price_cents AS was FROM listed)
        USING (store_id, commit_no, sku)
), changes AS (
    SELECT *, 'insert' AS change_type, is_now AS price_cents, 'INSERT' AS log_type FROM paired WHERE was IS NULL
    UNION ALL SELECT *, 'delete', was, 'DELETE' FROM paired WHERE is_now IS NULL
    UNION ALL SELECT *, 'update_preimage', was, 'DELETE' FROM paired WHERE was <> is_now
    UNION ALL SELECT *, 'update_postimage', is_now, 'UPDATE' FROM paired WHERE was <> is_now
)
SELECT store_id, file_version, commit_no, sku, change_type, price_cents, log_type,
       change_type = 'update_preimage' AS is_for_update
FROM changes JOIN (SELECT DISTINCT store_id, file_version, commit_no FROM listed) USING (store_id, commit_no)
