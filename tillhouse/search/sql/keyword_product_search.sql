WITH stop AS (
    SELECT unnest(string_split('a an for the my to of in on and after one each from that', ' ')) AS word
), asked AS (
    SELECT DISTINCT text_id, unnest(regexp_extract_all(lower(body), '[a-z0-9''-]+')) AS word
    FROM shopper_texts WHERE kind = 'search'
), offered AS (
    SELECT DISTINCT sku, aisle, unnest(regexp_extract_all(lower(concat(name, ' ', description)), '[a-z0-9''-]+')) AS word
    FROM products
), best AS (
    SELECT text_id, sku AS match_sku, aisle, count(*) AS shared
    FROM asked ANTI JOIN stop USING (word) JOIN offered USING (word) GROUP BY text_id, sku, aisle
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY shared DESC, sku) = 1
)
SELECT text_id, match_sku, aisle, coalesce(shared, 0)::INT AS overlap
FROM shopper_texts LEFT JOIN best USING (text_id)
WHERE kind = 'search'
