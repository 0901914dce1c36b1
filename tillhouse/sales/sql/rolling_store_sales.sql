WITH daily AS (
    SELECT store_id, sale_date, sum(units)::BIGINT AS units_sold
    FROM (SELECT DISTINCT * FROM shelf_days)
    GROUP BY GROUPING SETS ((store_id, sale_date), (sale_date))
)
SELECT *, sum(units_sold) OVER prior_week::BIGINT AS units_prior_7d, count(*) OVER prior_week::INT AS open_days_prior_7d,
       sum(units_sold) OVER (PARTITION BY store_id, date_trunc('month', sale_date) ORDER BY sale_date)::BIGINT
           AS units_mtd,
       sale_date - min(sale_date) OVER (PARTITION BY store_id) >= 7 AND open_days_prior_7d > 0
           AND 10 * units_sold * open_days_prior_7d > 14 * units_prior_7d AS spike
FROM daily
WINDOW prior_week AS (PARTITION BY store_id ORDER BY sale_date
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
