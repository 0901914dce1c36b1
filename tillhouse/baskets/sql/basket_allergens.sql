WITH members AS (
    SELECT 'basket' AS level, basket_id::VARCHAR AS group_key, allergens AS declared
    FROM scans JOIN products USING (sku) WHERE NOT voided
    UNION ALL
    SELECT 'aisle', aisle, allergens FROM products
)
SELECT level, group_key, list_sort(list_distinct(flatten(list(coalesce(declared, []))))) AS allergens,
       len(allergens)::INT AS n_allergens, NOT list_has_any(allergens, ['peanuts', 'tree_nuts']) AS nut_free
FROM members
GROUP BY level, group_key
