WITH lines AS (
    SELECT aisle, sku, qty, facings, row_number() OVER (PARTITION BY sku) = 1 AS once
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) JOIN products USING (sku)
)
SELECT aisle, count(DISTINCT sku) AS products, count(*) AS scans, sum(qty)::BIGINT AS units,
       sum(facings) FILTER (once)::BIGINT AS facings, sum(facings)::BIGINT AS naive_facings
FROM lines
GROUP BY aisle
