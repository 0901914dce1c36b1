WITH candidates AS (
    SELECT DISTINCT flyer_id, sku, slot.amount AS ad_pct, price_cents, pack_g::BIGINT AS grams, tax_bp
    FROM (SELECT flyer_id, unnest(slots) AS slot FROM flyers) JOIN products ON sku = slot.sku
    WHERE slot.kind = 'pct' AND slot.amount BETWEEN 0 AND 100 AND price_cents > 0 AND pack_g > 0
)
SELECT flyer_id, sku, ad_pct, price_cents, (price_cents::BIGINT * (100 - ad_pct) + 50) // 100 AS promo_cents,
       price_cents - promo_cents AS saving_cents, (promo_cents * 2000 + grams) // (2 * grams) AS cents_per_kg,
       (promo_cents * (10000 + tax_bp) + 5000) // 10000 AS checkout_cents
FROM candidates
WHERE saving_cents >= 75 AND cents_per_kg <= 1200
