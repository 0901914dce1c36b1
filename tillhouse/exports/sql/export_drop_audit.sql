SELECT e.store_id, export_date,
       CASE WHEN path IS NULL THEN 'missing' WHEN content = '' THEN 'empty' ELSE 'ok' END AS status,
       coalesce(strlen(content), 0) AS bytes
FROM (SELECT store_id, DATE '2026-11-26' + unnest([0, 1, 2, 3, 4]) AS export_date FROM stores) e
LEFT JOIN drop_files ON path = 'exports/' || e.store_id || '_' || export_date || '.csv'
