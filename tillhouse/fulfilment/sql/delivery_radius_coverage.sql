WITH pairs AS (
    SELECT home_id, store_id, round(sqrt((h.x_m::BIGINT - s.x_m) ^ 2 + (h.y_m::BIGINT - s.y_m) ^ 2))::INT AS dist_m
    FROM homes h LEFT JOIN stores s ON (h.x_m::BIGINT - s.x_m) ^ 2 + (h.y_m::BIGINT - s.y_m) ^ 2 <= 2500 ^ 2
)
SELECT *, count(store_id) OVER (PARTITION BY home_id)::INT AS choices,
       store_id IS NOT NULL AND row_number() OVER (PARTITION BY home_id ORDER BY dist_m, store_id) = 1 AS "nearest"
FROM pairs
