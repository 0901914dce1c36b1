WITH lines AS (
    SELECT store_id, basket_id, category, qty, qty::BIGINT * price_cents AS cents,
           count(*) OVER (PARTITION BY store_id, basket_id) AS size
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) JOIN products USING (sku)
), keyed AS (
    SELECT *, unnest(['store', 'category', 'size']) AS report, unnest([store_id, category, size::VARCHAR]) AS group_key
    FROM lines
)
SELECT report, group_key, count(DISTINCT (store_id, basket_id)) AS baskets, sum(qty)::BIGINT AS items,
       sum(cents)::BIGINT AS revenue_cents
FROM keyed
GROUP BY ALL
