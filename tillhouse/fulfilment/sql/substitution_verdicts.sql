SELECT a.sku, b.sku AS sub_sku, NOT list_has_all(a.allergens, list_distinct(b.allergens)) AS new_allergen,
       CASE WHEN new_allergen OR a.kind <> b.kind THEN 'reject'
            WHEN NOT new_allergen AND a.kind = b.kind AND a.variant = b.variant AND a.pack_g > 0
                 AND b.pack_g BETWEEN 0.8 * a.pack_g AND 1.2 * a.pack_g AND b.price_cents <= 1.2 * a.price_cents
                THEN 'accept'
            ELSE 'ask_customer' END AS verdict
FROM products a JOIN products b ON list_contains(a.substitutes, b.sku) AND a.sku <> b.sku
WHERE NOT a.in_stock
