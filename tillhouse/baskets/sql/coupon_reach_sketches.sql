-- Exact figures. The sketches equal them for as long as they hold every card.
WITH mailed AS (
    SELECT DISTINCT loyalty_id FROM homes WHERE emailed AND loyalty_id IS NOT NULL
), cards AS (
    SELECT store_id, loyalty_id, sum(qty::BIGINT * coalesce(unit_cents, 0)) AS cents
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided AND loyalty_id IS NOT NULL)
    GROUP BY GROUPING SETS ((store_id, loyalty_id), (loyalty_id))
)
SELECT store_id, count(*) AS buyers, sum(cents)::BIGINT AS spend_cents, count(m.loyalty_id) AS reached_buyers,
       sum(if(m.loyalty_id IS NULL, 0, cents))::BIGINT AS reached_spend_cents,
       buyers - reached_buyers AS missed_buyers, spend_cents - reached_spend_cents AS missed_spend_cents,
       missed_buyers + (SELECT count(*) FROM mailed) AS touched
FROM cards c LEFT JOIN mailed m ON m.loyalty_id = c.loyalty_id
GROUP BY store_id
