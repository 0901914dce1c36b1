WITH spelled AS (
    SELECT *, ' ' || trim(regexp_replace(lower(coalesce(raw, '')), '[^a-z0-9]+', ' ', 'g')) || ' ' AS padded
    FROM (SELECT text_id, NULL AS sku, body AS raw FROM shopper_texts WHERE kind IN ('receipt', 'search')
          UNION ALL SELECT NULL, sku, name FROM products)
), weights AS (
    SELECT text_id, sku, gram, count(*) / sqrt(sum(count(*) ^ 2) OVER (PARTITION BY text_id, sku)) AS weight
    FROM (SELECT *, substr(padded, unnest(range(1, length(padded) - 1)), 3) AS gram FROM spelled)
    GROUP BY text_id, sku, gram
), ranked AS (
    SELECT t.text_id, p.sku, sum(t.weight * p.weight) AS cosine,
           row_number() OVER (PARTITION BY t.text_id ORDER BY round(cosine, 11) DESC, p.sku) AS place
    FROM weights t JOIN weights p USING (gram) WHERE t.text_id IS NOT NULL AND p.sku IS NOT NULL
    GROUP BY t.text_id, p.sku
)
SELECT text_id, max(r.sku) FILTER (place = 1) AS match_sku, coalesce(max(cosine), 0) AS score,
       coalesce(max(cosine) FILTER (place > 1), 0) AS runner_up
FROM shopper_texts LEFT JOIN ranked r USING (text_id)
WHERE kind IN ('receipt', 'search')
GROUP BY text_id
