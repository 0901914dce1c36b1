WITH judged AS (
    -- json_valid forgives NaN, Infinity and trailing commas, so those are looked for outside the strings.
    SELECT store_id,
           CASE WHEN json_valid(payload) AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                                                                '(?i)nan|inf|,\s*[\]}]') THEN payload END AS clean
    FROM (SELECT DISTINCT * FROM lane_events)
), fields AS (
    SELECT store_id, if(clean IS NULL, 'quarantined', 'clean') AS status,
           CASE WHEN json_type(clean, '$.lane') LIKE '%BIGINT' THEN try_cast(clean ->> '$.lane' AS INT) END AS lane,
           CASE WHEN json_type(clean, '$.qty') LIKE '%BIGINT' THEN try_cast(clean ->> '$.qty' AS INT) END AS qty,
           CASE WHEN json_type(clean, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(clean ->> '$.price' AS DECIMAL(10, 2)) END AS price
    FROM judged
)
SELECT store_id, status, lane, count(*) AS events, sum(qty)::BIGINT AS units,
       sum(qty::DECIMAL(20, 0) * price)::DECIMAL(28, 2) AS revenue
FROM fields
GROUP BY ALL
