WITH vectors AS (
    SELECT 'products' AS source, 1 AS present, embedding FROM products
    UNION ALL SELECT 'searches', 1, embedding FROM shopper_texts WHERE kind = 'search'
)
SELECT source, count(present) AS n_rows,
       count(*) FILTER (len(embedding) = 16 AND len(list_filter(embedding, lambda x: isfinite(x))) = 16
                        AND len(list_filter(embedding, lambda x: x <> 0)) > 0) AS usable,
       n_rows - count(embedding) AS missing, count(embedding) - usable AS faulty,
       min(len(embedding))::INT AS min_dimension, max(len(embedding))::INT AS max_dimension
FROM (SELECT unnest(['products', 'searches']) AS source) LEFT JOIN vectors USING (source)
GROUP BY source
