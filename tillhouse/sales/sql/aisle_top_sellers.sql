SELECT aisle, sku, sum(qty)::BIGINT AS units, count(DISTINCT store_id) AS stores,
       rank() OVER (PARTITION BY aisle ORDER BY sum(qty) DESC)::INT AS sales_rank
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) JOIN products USING (sku)
GROUP BY aisle, sku
QUALIFY sales_rank <= 2
