WITH lines AS (
    SELECT DISTINCT *, qty::BIGINT * coalesce(unit_cents, 0) AS cents, loaded_at < TIMESTAMP '2026-11-24' AS early
    FROM scans WHERE NOT voided
)
SELECT store_id, scanned_at::DATE AS sale_date, count(DISTINCT basket_id) AS receipts, sum(qty)::BIGINT AS units,
       sum(cents)::BIGINT AS revenue_cents,
       CASE WHEN NOT bool_or(early) THEN 'new'
            WHEN receipts = count(DISTINCT basket_id) FILTER (early) AND units = sum(qty) FILTER (early)
                 AND revenue_cents = sum(cents) FILTER (early) THEN 'same'
            ELSE 'changed' END AS change
FROM lines
GROUP BY store_id, sale_date
