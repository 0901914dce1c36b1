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
SELECT d.relationship, count(cents) FILTER (s.key IS NULL) AS null_key_rows, duplicate_keys,
       count(DISTINCT s.key) FILTER (n IS NULL) AS orphan_keys, count(s.key) FILTER (n IS NULL) AS orphan_rows,
       coalesce(sum(cents) FILTER (s.key IS NOT NULL AND n IS NULL), 0)::BIGINT AS dropped_cents,
       coalesce(sum(cents * (n - 1)), 0)::BIGINT AS overcount_cents, duplicate_keys + orphan_keys = 0 AS holds
FROM (SELECT relationship, count(*) FILTER (n > 1) AS duplicate_keys
      FROM (SELECT unnest(['barcode', 'sku', 'store_id', 'loyalty_id']) AS relationship)
      LEFT JOIN targets USING (relationship) GROUP BY ALL) d
LEFT JOIN scanned s ON s.relationship = d.relationship
LEFT JOIN targets t ON t.relationship = d.relationship AND t.key = s.key
GROUP BY d.relationship, duplicate_keys
