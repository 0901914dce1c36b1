SELECT store_id, lane, count(*) AS scans, sum(qty)::BIGINT AS units,
       sum(qty::BIGINT * unit_cents)::BIGINT AS revenue_cents, count(*) - count(unit_cents) AS unpriced_scans,
       count(loyalty_id) AS loyalty_scans, count(DISTINCT sku) AS distinct_skus
FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
GROUP BY ALL
