WITH lines AS (
    SELECT store_id, category, channel, if(scanned_at >= TIMESTAMP '2026-11-23', qty, 0) AS late, qty - late AS early
    FROM (SELECT DISTINCT * FROM scans WHERE NOT voided) LEFT JOIN products USING (sku)
    WHERE scanned_at::DATE BETWEEN DATE '2026-11-16' AND DATE '2026-11-29'
), segments AS (
    SELECT concat_ws(',', if(grouping(store_id) = 0, 'store_id', NULL), if(grouping(category) = 0, 'category', NULL),
                     if(grouping(channel) = 0, 'channel', NULL)) AS named,
           store_id, category, channel, sum(late)::BIGINT AS i, sum(early)::BIGINT AS r,
           (SELECT sum(late) FROM lines) AS all_i, (SELECT sum(early) FROM lines) AS all_r
    FROM lines GROUP BY CUBE (store_id, category, channel) HAVING count(*) > 0
)
SELECT if(named = '', 'all', named) AS dims, store_id, category, channel, i AS metric_interest, r AS metric_reference,
       i - r AS difference, abs(i - r) AS contribution,
       CASE WHEN all_r <> r THEN i - r * (all_i - i) / (all_r - r) WHEN all_i = i THEN i - r END
           AS unexpected_difference,
       greatest(i / nullif(all_i, 0), r / nullif(all_r, 0)) AS apriori_support
FROM segments
