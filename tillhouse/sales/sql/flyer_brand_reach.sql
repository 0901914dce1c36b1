WITH advertised AS (
    SELECT brand, sku, weekly_units, households, row_number() OVER (PARTITION BY sku) = 1 AS first_of_product,
           row_number() OVER (PARTITION BY brand, flyer_id) = 1 AS first_of_flyer
    FROM (SELECT flyer_id, households, unnest(slots).sku AS sku FROM flyers) JOIN products USING (sku)
)
SELECT brand, count(*) AS slots, count(DISTINCT sku) AS products, sum(weekly_units) FILTER (first_of_product) AS units,
       sum(weekly_units) AS naive_units, sum(households) FILTER (first_of_flyer)::BIGINT AS households,
       sum(households)::BIGINT AS naive_households
FROM advertised
GROUP BY brand
