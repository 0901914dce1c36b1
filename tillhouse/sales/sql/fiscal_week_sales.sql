WITH weekly AS (
    SELECT store_id, week_index, sum(units)::BIGINT AS units_sold
    FROM (SELECT DISTINCT *, 1 + floor((sale_date - DATE '2025-09-29') / 7)::INT AS week_index FROM shelf_days)
    GROUP BY GROUPING SETS ((store_id, week_index), (week_index))
)
SELECT *, sum(units_sold) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)::BIGINT AS units_prev_week,
       sum(units_sold) OVER (series RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING)::BIGINT AS units_prior_4wk,
       sum(units_sold) OVER series::BIGINT AS units_to_date,
       coalesce(week_index >= min(week_index) OVER series + 4 AND 16 * units_sold > 5 * units_prior_4wk, false) AS spike
FROM weekly
WINDOW series AS (PARTITION BY store_id ORDER BY week_index)
