WITH book AS (
    SELECT DISTINCT ON (layer, sku) * FROM price_feed WHERE effective_date <= DATE '2026-11-30'
    ORDER BY effective_date DESC, feed_batch DESC, price_cents DESC
)
SELECT store_id, basket_id, sum(qty::BIGINT * coalesce(everyday.price_cents, 0))::BIGINT AS live_cents,
       sum(qty::BIGINT * coalesce(cleared.price_cents, promo.price_cents, everyday.price_cents, 0))::BIGINT
           AS promo_cents,
       live_cents - promo_cents AS saving_cents, count(*) - count(everyday.price_cents) AS unpriced_lines
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) s
LEFT JOIN book everyday ON everyday.sku = s.sku AND everyday.layer = 'chain'
LEFT JOIN book promo ON promo.sku = s.sku AND promo.layer = 'promo'
LEFT JOIN book cleared ON cleared.sku = s.sku AND cleared.layer = 'clearance'
GROUP BY store_id, basket_id
