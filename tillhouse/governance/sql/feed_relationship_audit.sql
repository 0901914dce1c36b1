WITH feeds AS (
    SELECT 'sales' AS feed, store_id, sku, scanned_at::DATE AS sale_date, qty::BIGINT * unit_cents AS worth
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
    UNION ALL
    SELECT 'shelves', store_id, sku, sale_date, units::BIGINT * price_cents FROM (SELECT DISTINCT * FROM shelf_days)
    UNION ALL
    SELECT 'prices', store_id, sku, NULL, 0
    FROM (SELECT DISTINCT store_id, sku, price_cents FROM price_files
          QUALIFY file_version = max(file_version) OVER (PARTITION BY store_id))
),
declared(source, target, dated, one_source, one_target) AS (
    VALUES ('sales', 'prices', false, false, true), ('prices', 'shelves', false, true, false),
           ('sales', 'shelves', false, false, false), ('shelves', 'sales', true, true, true)
),
usage AS (
    SELECT source || '_' || target AS relationship, one_source, one_target, store_id, sku, if(dated, sale_date, NULL),
           count(*) FILTER (feed = source) AS source_rows, count(*) FILTER (feed = target) AS target_rows,
           sum(worth) FILTER (feed = source) AS cents
    FROM declared LEFT JOIN feeds ON feed IN (source, target) GROUP BY ALL
),
judged AS (
    SELECT *, sku IS NOT NULL AND one_source AND source_rows > 1 AS in_source,
           sku IS NOT NULL AND one_target AND target_rows > 1 AS in_target,
           sku IS NOT NULL AND target_rows = 0 AS orphan
    FROM usage
)
SELECT relationship, sum(if(sku IS NULL, source_rows, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (in_source) AS source_duplicates, count(*) FILTER (in_target) AS target_duplicates,
       count(*) FILTER (orphan) AS orphan_keys, sum(if(orphan, source_rows, 0))::BIGINT AS orphan_rows,
       coalesce(sum(cents) FILTER (orphan), 0)::BIGINT AS dropped_cents,
       coalesce(sum(cents * (target_rows - 1)) FILTER (in_target), 0)::BIGINT AS overcount_cents,
       NOT bool_or(in_source OR in_target OR orphan) AS holds
FROM judged GROUP BY relationship
