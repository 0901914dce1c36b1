WITH listed AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY store_id, sku ORDER BY file_version) AS written,
           max(file_version) OVER (PARTITION BY store_id) AS newest
    FROM (SELECT store_id, file_version, sku, max(price_cents) AS price FROM price_files GROUP BY ALL)
)
SELECT store_id, sku, arg_max(price, file_version) AS price_cents, max(file_version) FILTER (written) AS changed_version,
       count(*) FILTER (written) - 1 AS updates, max(file_version) < max(newest) AS delisted
FROM listed
GROUP BY ALL
