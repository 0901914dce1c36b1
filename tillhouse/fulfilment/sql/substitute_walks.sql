WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM (SELECT sku AS src, unnest(substitutes) AS dst FROM products)
    WHERE dst IN (SELECT sku FROM products)
), chains AS (
    SELECT [sku] AS stops, []::VARCHAR[] AS steps FROM products WHERE NOT in_stock
    UNION ALL
    SELECT list_append(stops, dst), list_append(steps, src || '>' || dst)
    FROM chains JOIN edges ON src = stops[-1] WHERE len(steps) < 3
)
SELECT stops[1] AS src_sku, sku AS dst_sku, len(steps)::INT AS hops, list_unique(stops) = len(stops) AS acyclic,
       list_unique(steps) = len(steps) AS trail, count(*) AS walks, in_stock AS dst_in_stock
FROM chains JOIN products ON sku = stops[-1]
WHERE len(steps) > 0
GROUP BY ALL
