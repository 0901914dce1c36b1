WITH series AS (
    SELECT store_id, sku, list(units ORDER BY sale_date) AS sold, list(sale_date ORDER BY sale_date) AS dates,
           count(*) AS n
    FROM (SELECT DISTINCT * FROM shelf_days) GROUP BY ALL
), best AS (
    SELECT store_id, sku, n, k, dates[k + 1] AS change_date, sold[:k] AS head, sold[k + 1:] AS tail,
           k * list_var_pop(head) + (n - k) * list_var_pop(tail) AS sse
    FROM (SELECT *, unnest(generate_series(7, n - 7)) AS k FROM series)
    QUALIFY row_number() OVER (PARTITION BY store_id, sku ORDER BY round(sse, 7), k) = 1
)
SELECT store_id, sku, change_date, list_avg(head) AS avg_before, list_avg(tail) AS avg_after,
       100 * (avg_after - avg_before) / nullif(avg_before, 0) AS shift_pct, n - k AS days_after,
       list_min(tail) AS min_after, list_max(tail) AS max_after, list_stddev_samp(tail) AS stddev_after
FROM best
WHERE avg_after <> avg_before AND abs(avg_after - avg_before) >= 3 * sqrt(sse / (n - 2))
