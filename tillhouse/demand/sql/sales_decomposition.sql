WITH levels AS (
    SELECT store_id, sku, sale_date, isodow(sale_date) AS weekday, units, avg(units) OVER week AS level
    FROM (SELECT DISTINCT * FROM shelf_days)
    WINDOW week AS (PARTITION BY store_id, sku ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER week = 7
), effects AS (
    SELECT store_id, sku, weekday,
           avg(units - level) - avg(avg(units - level)) OVER (PARTITION BY store_id, sku) AS weekday_effect
    FROM levels GROUP BY store_id, sku, weekday
)
SELECT store_id, sku, sale_date, units, level, weekday_effect, units - level - weekday_effect AS remainder
FROM levels JOIN effects USING (store_id, sku, weekday)
