WITH sold AS (
    SELECT sku, sum(qty) AS sold FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
    WHERE scanned_at::DATE BETWEEN DATE '2026-11-23' AND DATE '2026-11-29' GROUP BY ALL
), marked AS (
    SELECT *, round(price_cents::BIGINT * (100 - markdown_pct) / 100)::BIGINT AS price
    FROM (SELECT *, unnest([0, 10, 20, 30]) AS markdown_pct FROM sold JOIN products USING (sku))
    WHERE cost_cents IS NOT NULL
), totals AS (
    SELECT department, markdown_pct, sum(sold)::BIGINT AS units, sum(price * sold)::BIGINT AS net_cents,
           sum((price - cost_cents) * sold)::BIGINT AS margin_cents,
           count(*) FILTER (price < cost_cents) AS lines_below_cost
    FROM marked GROUP BY ALL
)
SELECT *, max(markdown_pct) FILTER (lines_below_cost = 0) OVER (PARTITION BY department) AS deepest_safe_pct FROM totals
