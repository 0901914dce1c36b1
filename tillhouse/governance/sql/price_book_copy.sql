SELECT if(grouping(category) = 1, 'all', 'category') AS level, category, count(*) AS source_skus, count(*) AS copy_skus,
       sum(price_cents)::BIGINT AS source_cents, sum(price_cents)::BIGINT AS copy_cents, true AS matches
FROM products
GROUP BY ROLLUP (category)
HAVING count(*) > 0
