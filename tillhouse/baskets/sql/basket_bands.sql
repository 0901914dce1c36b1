WITH baskets AS (
    SELECT store_id, sum(qty::BIGINT * coalesce(unit_cents, 0))::BIGINT AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided)
    GROUP BY store_id, basket_id
), described AS (
    SELECT store_id, count(*) AS baskets, avg(cents) AS mean_cents, stddev_samp(cents) AS std_cents,
           list(cents ORDER BY cents) AS sorted
    FROM baskets GROUP BY ALL
)
SELECT store_id, baskets, mean_cents, std_cents, sorted[1] AS min_cents, sorted[(baskets + 3) // 4] AS q1,
       sorted[(baskets + 1) // 2] AS q2, sorted[(3 * baskets + 3) // 4] AS q3, sorted[-1] AS max_cents,
       q3 + 1.5::DOUBLE * (q3 - q1) AS fence,
       len(list_filter(sorted, lambda cents: cents BETWEEN q3 AND fence)) AS coupon_baskets,
       len(list_filter(sorted, lambda cents: cents > fence)) AS bulk_baskets
FROM described
