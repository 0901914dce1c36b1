WITH usable AS MATERIALIZED (
    SELECT text_id, sku, aisle, embedding::DOUBLE[] AS vector
    FROM (SELECT text_id, embedding FROM shopper_texts WHERE kind = 'search'
          UNION ALL BY NAME SELECT sku, aisle, embedding FROM products)
    WHERE len(embedding) = 16 AND len(list_filter(embedding, lambda x: isfinite(x))) = 16
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT s.text_id, p.sku, p.aisle, 1 - list_cosine_similarity(s.vector, p.vector) AS distance
    FROM usable s JOIN usable p ON s.text_id IS NOT NULL AND p.sku IS NOT NULL
)
SELECT text_id, row_number() OVER (PARTITION BY text_id ORDER BY round(distance, 12), sku)::INT AS "position", sku,
       aisle, distance
FROM pairs
QUALIFY "position" <= 3
