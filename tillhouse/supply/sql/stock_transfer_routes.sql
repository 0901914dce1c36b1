WITH RECURSIVE listed AS (
    SELECT * FROM (SELECT store_id, unnest(roads, recursive := true) FROM stores)
    WHERE "minutes" IS NOT NULL AND to_store <> store_id AND to_store IN (SELECT store_id FROM stores)
), edges AS (
    SELECT src, dst, min("minutes") AS cost
    FROM (SELECT unnest([store_id, to_store]) AS src, unnest([to_store, store_id]) AS dst, "minutes" FROM listed)
    GROUP BY ALL
), trips AS (
    SELECT store_id AS from_store, store_id AS reached, 0 AS hops, 0::BIGINT AS spent FROM stores WHERE surplus_cases > 0
    UNION ALL
    SELECT from_store, dst, hops + 1, spent + cost FROM trips JOIN edges ON src = reached WHERE hops < 3
), routes AS (
    SELECT reached, from_store, hops, min(spent) AS spent, count(*) AS paths FROM trips WHERE reached <> from_store
    GROUP BY reached, from_store, hops
    QUALIFY hops = min(hops) OVER (PARTITION BY reached, from_store)
)
SELECT store_id AS to_store, from_store, hops, spent AS "minutes", coalesce(paths > 1, false) AS ambiguous,
       paths IS NOT NULL AND row_number() OVER (PARTITION BY store_id ORDER BY hops, spent, from_store) = 1 AS chosen
FROM stores LEFT JOIN routes ON reached = store_id
WHERE short_cases > 0
