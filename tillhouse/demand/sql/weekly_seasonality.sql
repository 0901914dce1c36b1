WITH levels AS (
    SELECT store_id, sku, sale_date, units, avg(units) OVER seven AS level
    FROM (SELECT DISTINCT * FROM shelf_days)
    WINDOW seven AS (PARTITION BY store_id, sku ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER seven = 7
), effects AS (
    SELECT *, residual - avg(residual) OVER (PARTITION BY store_id, sku) AS effect
    FROM (SELECT store_id, sku, isodow(sale_date)::INT AS weekday, avg(units - level) AS residual
          FROM levels GROUP BY ALL)
), extremes AS (
    SELECT store_id, sku, first(weekday ORDER BY round(effect, 9) DESC, weekday) AS peak_day,
           first(weekday ORDER BY round(effect, 9), weekday) AS trough_day, max(effect) - min(effect) AS amplitude
    FROM effects GROUP BY ALL HAVING count(*) = 7
)
SELECT store_id, sku, weekday, effect, peak_day, trough_day, amplitude FROM effects JOIN extremes USING (store_id, sku)
