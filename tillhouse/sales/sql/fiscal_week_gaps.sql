WITH reported AS (
    SELECT store_id, list(DISTINCT 1 + floor((sale_date - DATE '2025-09-29') / 7)::INT) AS seen
    FROM shelf_days GROUP BY ROLLUP (store_id) HAVING count(*) > 0
)
SELECT store_id, list_min(seen) AS first_week, list_max(seen) AS last_week,
       list_filter(range(first_week, last_week), lambda w: NOT list_contains(seen, w))::INT[] AS missing_weeks,
       len(missing_weeks) = 0 AS unbroken
FROM reported
