WITH usable AS (
    SELECT sku, category, organic, in_stock, pack_g, floor(100 * price_cents::BIGINT / pack_g)::BIGINT AS unit_price
    FROM products WHERE pack_g > 0 AND category IS NOT NULL AND organic IS NOT NULL
), scored AS (
    SELECT a.sku AS oos_sku, b.sku AS sub_sku,
           if(a.category = b.category, 0, 1000) + abs(a.unit_price - b.unit_price) + abs(a.pack_g - b.pack_g) // 10
               + if(a.organic = b.organic, 0, 50) AS score
    FROM usable a JOIN usable b ON NOT a.in_stock AND b.in_stock
)
SELECT oos_sku, row_number() OVER (PARTITION BY oos_sku ORDER BY score, sub_sku)::INT AS choice, sub_sku, score
FROM scored
QUALIFY choice <= 2
