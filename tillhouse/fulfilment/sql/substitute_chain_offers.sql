WITH RECURSIVE chains AS (
    SELECT sku, price_cents::BIGINT AS wanted_cents, sku AS reached, 0 AS hops FROM products WHERE NOT in_stock
    UNION
    SELECT sku, wanted_cents, dst, hops + 1
    FROM chains JOIN (SELECT sku AS src, unnest(substitutes) AS dst FROM products) ON src = reached WHERE hops < 3
), offers AS (
    SELECT DISTINCT ON (c.sku) c.sku, reached AS offer_sku, hops, abs(price_cents - wanted_cents) AS price_gap_cents
    FROM chains c JOIN products p ON p.sku = reached WHERE in_stock
    ORDER BY hops, price_gap_cents, offer_sku
)
SELECT sku, offer_sku, hops, price_gap_cents FROM products LEFT JOIN offers USING (sku) WHERE NOT in_stock
