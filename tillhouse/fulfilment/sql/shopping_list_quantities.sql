WITH tokens AS (
    SELECT text_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT text_id, regexp_extract_all(lower(body), '[0-9]+(\.[0-9]+)?|\pL+') AS found FROM shopper_texts)
), meanings(token, number, unit) AS (
    VALUES ('one', 1, NULL), ('two', 2, NULL), ('three', 3, NULL), ('four', 4, NULL), ('five', 5, NULL),
           ('six', 6, NULL), ('seven', 7, NULL), ('eight', 8, NULL), ('nine', 9, NULL), ('ten', 10, NULL),
           ('eleven', 11, NULL), ('twelve', 12, NULL), ('dozen', 12, NULL), ('couple', 2, NULL), ('half', 0.5, NULL),
           ('g', 1, 'g'), ('kg', 1000, 'g'), ('lb', 453.592, 'g'), ('lbs', 453.592, 'g'), ('oz', 28.3495, 'g'),
           ('ml', 1, 'ml'), ('l', 1000, 'ml')
), lines AS (
    SELECT text_id,
           coalesce(product(if(token SIMILAR TO '[0-9.]+', try_cast(token AS DOUBLE), number)) FILTER (unit IS NULL), 1)
               * coalesce(arg_min(number, place) FILTER (unit IS NOT NULL), 1) AS quantity,
           coalesce(arg_min(unit, place) FILTER (unit IS NOT NULL), 'each') AS unit
    FROM tokens LEFT JOIN meanings USING (token) GROUP BY text_id
)
SELECT text_id, quantity, unit FROM shopper_texts LEFT JOIN lines USING (text_id) WHERE kind = 'list'
