WITH book AS (
    SELECT DISTINCT ON (layer, sku) * FROM price_feed WHERE effective_date <= DATE '2026-11-30'
    ORDER BY effective_date DESC, feed_batch DESC, price_cents DESC
), offers AS (
    SELECT sku, kind, amount, min_qty, count(*) AS listings FROM (SELECT unnest(slots, recursive := true) FROM flyers)
    WHERE sku IS NOT NULL AND kind IS NOT NULL AND amount IS NOT NULL AND min_qty IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT scan_id, s.store_id, basket_id, s.sku, qty,
           qty::BIGINT * coalesce(own.price_cents, regional.price_cents, everyday.price_cents) AS gross
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND qty > 0) s
    LEFT JOIN stores ON stores.store_id = s.store_id
    LEFT JOIN book own ON own.sku = s.sku AND own.layer = 'store:' || s.store_id
    LEFT JOIN book regional ON regional.sku = s.sku AND regional.layer = 'region:' || region
    LEFT JOIN book everyday ON everyday.sku = s.sku AND everyday.layer = 'chain'
    WHERE gross IS NOT NULL
), applied AS (
    SELECT scan_id, sku, kind, amount, min_qty,
           CASE kind WHEN 'pct' THEN floor(gross * amount / 100)::BIGINT ELSE amount::BIGINT * qty END AS cents
    FROM lines JOIN offers USING (sku) WHERE qty >= min_qty AND kind IN ('pct', 'off')
), baskets AS (
    SELECT store_id, sum(gross) AS gross, sum(coalesce(discount, 0)) AS discount, count(discount) AS discounted
    FROM lines
    LEFT JOIN (SELECT scan_id, max(cents) AS discount FROM applied WHERE cents > 0 GROUP BY ALL) USING (scan_id)
    GROUP BY store_id, basket_id
)
SELECT store_id, count(*) AS baskets, sum(gross)::BIGINT AS gross_cents, sum(discount)::BIGINT AS discount_cents,
       gross_cents - discount_cents AS net_cents, sum(discounted)::BIGINT AS discounted_lines,
       median((gross - discount)::DOUBLE) AS median_basket_cents
FROM baskets
GROUP BY store_id
