WITH pairs AS (
    SELECT home_id, store_id, (h.x_m::BIGINT - s.x_m) ^ 2 + (h.y_m::BIGINT - s.y_m) ^ 2 AS squared,
           count(*) OVER (PARTITION BY home_id) AS choices,
           row_number() OVER (PARTITION BY home_id ORDER BY round(sqrt(squared)), store_id) AS place
    FROM homes h JOIN stores s ON (h.x_m::BIGINT - s.x_m) ^ 2 + (h.y_m::BIGINT - s.y_m) ^ 2 <= 2500 ^ 2
)
SELECT store_id, count(home_id) AS homes_in_radius, count(*) FILTER (place = 1) AS nearest_for,
       count(*) FILTER (choices = 1) AS only_store_for
FROM stores LEFT JOIN pairs USING (store_id)
GROUP BY ALL
