WITH scanned AS (
    SELECT unnest(['barcode', 'sku', 'store_id', 'loyalty_id']) AS relationship,
           unnest([barcode, sku, store_id, loyalty_id::VARCHAR]) AS key, qty::BIGINT * coalesce(unit_cents, 0) AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
), targets AS (
    SELECT relationship, key, count(*) AS n
    FROM (SELECT 'barcode' AS relationship, barcode AS key FROM products
          UNION ALL SELECT 'sku', sku FROM products
          UNION ALL SELECT 'store_id', store_id FROM stores
          UNION ALL SELECT 'loyalty_id', loyalty_id::VARCHAR FROM homes)
    WHERE key IS NOT NULL GROUP BY ALL
)
SELECT relationship, key, count(cents) AS scans, coalesce(sum(cents), 0)::BIGINT AS cents,
       coalesce(n, 0) AS target_rows, if(n IS NULL, 'orphan', 'duplicate') AS problem
FROM scanned FULL JOIN targets USING (relationship, key)
WHERE key IS NOT NULL AND n IS DISTINCT FROM 1
GROUP BY relationship, key, n
