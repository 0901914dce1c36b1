WITH reviews AS (
    SELECT unnest(['store', 'department']) AS level, unnest([store_id, department]) AS group_key,
           nullif(issue, 'none') AS complaint, sentiment AS mood
    FROM shopper_texts t LEFT JOIN products USING (sku) WHERE t.kind = 'review'
), counted AS (
    SELECT *, count(complaint) OVER (PARTITION BY level, group_key, complaint) AS said,
           count(mood) OVER (PARTITION BY level, group_key, mood) AS felt
    FROM reviews
)
SELECT level, group_key, count(*) AS comments, if(most >= 2, min(complaint) FILTER (said = most), 'none') AS top_issue,
       most AS mentions, count(DISTINCT complaint) FILTER (said = most) > 1 AS tied,
       first(mood ORDER BY felt DESC, mood) AS sentiment, count(*) FILTER (complaint = 'out_of_stock') > 0 AS any_out_of_stock
FROM (SELECT *, max(said) OVER (PARTITION BY level, group_key) AS most FROM counted)
GROUP BY level, group_key, most
