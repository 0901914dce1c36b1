SELECT sku, (100 * price_cents::BIGINT // pack_g * 0.01)::DECIMAL(12, 2) AS unit_label,
       (round(100 * price_cents::BIGINT / pack_g) / 100)::DECIMAL(12, 2) AS unit_rounded,
       (trunc(100 * (promo_cents::BIGINT - price_cents) / pack_g) / 100)::DECIMAL(12, 2) AS saving_label,
       '$' || unit_label || ' / 100 g' AS label_text
FROM products
WHERE pack_g > 0
