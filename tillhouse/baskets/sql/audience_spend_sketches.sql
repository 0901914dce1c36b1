-- The exact figures, which the summaries give as long as no store has more cards than a summary holds.
WITH spend AS (
    SELECT store_id, loyalty_id, sum(qty::BIGINT * coalesce(unit_cents, 0)) AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND loyalty_id IS NOT NULL)
    GROUP BY GROUPING SETS ((store_id, loyalty_id), (loyalty_id))
),
members AS (
    SELECT 'registered' AS audience, loyalty_id, true AS reached FROM homes
    UNION SELECT 'emailed', loyalty_id, true FROM homes WHERE emailed
    UNION SELECT 'leafleted', loyalty_id, true FROM homes JOIN flyers
        ON x_m > least(x1, x2) AND x_m < greatest(x1, x2) AND y_m > least(y1, y2) AND y_m < greatest(y1, y2)
)
SELECT audience, store_id, count(reached) AS reached_buyers, sum(if(reached, cents, 0))::BIGINT AS reached_spend_cents,
       count(*) - count(reached) AS missed_buyers, sum(if(reached, 0, cents))::BIGINT AS missed_spend_cents,
       missed_buyers + coalesce(max(cards), 0) AS touched, sum(cents)::BIGINT AS touched_spend_cents
FROM (SELECT *, unnest(['registered', 'emailed', 'leafleted']) AS audience FROM spend)
LEFT JOIN members USING (audience, loyalty_id)
LEFT JOIN (SELECT audience, count(loyalty_id) AS cards FROM members GROUP BY audience) USING (audience)
GROUP BY audience, store_id
