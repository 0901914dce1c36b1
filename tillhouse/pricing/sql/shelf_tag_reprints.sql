WITH ends AS (
    SELECT store_id, sku, max(price_cents) FILTER (file_version = oldest)::BIGINT AS loaded,
           max(price_cents) FILTER (file_version = newest) AS latest
    FROM (SELECT *, min(file_version) OVER store AS oldest, max(file_version) OVER store AS newest
          FROM price_files WINDOW store AS (PARTITION BY store_id))
    GROUP BY ALL
), states AS (
    SELECT store_id, sku, loaded, loaded + if(department = 'dairy', 20, 0) AS raised,
           if(region = 'north' AND NOT in_stock, NULL, raised) AS cleared, coalesce(latest, cleared) AS merged
    FROM ends LEFT JOIN products USING (sku) LEFT JOIN stores USING (store_id)
), steps AS (
    SELECT unnest([2, 3, 4]) AS step, store_id, sku, unnest([loaded, raised, cleared]) AS before_cents,
           unnest([raised, cleared, merged]) AS after_cents
    FROM states
)
SELECT *, CASE WHEN before_cents IS NULL THEN 'new' WHEN after_cents IS NULL THEN 'remove' ELSE 'reprint' END AS action
FROM steps
WHERE before_cents IS DISTINCT FROM after_cents
