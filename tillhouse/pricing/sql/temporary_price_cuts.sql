WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER series AS place, sign(price_cents::BIGINT - lag(price_cents) OVER series) AS move
    FROM (SELECT DISTINCT store_id, sku, sale_date, price_cents FROM shelf_days WHERE price_cents IS NOT NULL)
    WINDOW series AS (PARTITION BY store_id, sku ORDER BY sale_date)
), peaks AS (
    SELECT * FROM moves
    QUALIFY move = 1 AND lead(move) OVER (PARTITION BY store_id, sku ORDER BY place) IS DISTINCT FROM 1
), candidates AS (
    SELECT store_id, sku, fall.place - 1 AS first_place, min(peaks.place) AS last_place
    FROM moves fall JOIN peaks USING (store_id, sku) WHERE fall.move = -1 AND peaks.place > fall.place GROUP BY ALL
), dips AS (
    SELECT store_id, sku, 1 AS dip_no, min(first_place) AS first_place, min(last_place) AS last_place
    FROM candidates GROUP BY store_id, sku
    UNION ALL
    SELECT store_id, sku, dip_no + 1, min(c.first_place), min(c.last_place)
    FROM dips JOIN candidates c USING (store_id, sku) WHERE c.first_place > dips.last_place
    GROUP BY store_id, sku, dip_no
)
SELECT store_id, sku, dip_no, min(sale_date) AS start_day, min(sale_date) FILTER (place > first_place) AS cut_day,
       max(sale_date) AS back_day, count(*)::INT AS days, arg_min(price_cents, place) AS before_cents,
       min(price_cents) AS promo_cents, arg_max(price_cents, place) AS back_cents
FROM dips JOIN moves USING (store_id, sku)
WHERE place BETWEEN first_place AND last_place
GROUP BY ALL
