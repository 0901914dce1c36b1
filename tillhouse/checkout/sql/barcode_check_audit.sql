WITH classed AS (
    SELECT *, regexp_replace(barcode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code,
           CASE WHEN code IS NULL THEN NULL
                WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_numeric'
                WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'bad_length'
                WHEN list_sum(list_transform(string_split(reverse(code), ''),
                                             lambda digit, place: (ascii(digit) - 48) * (3 - 2 * (place % 2)))) % 10 = 0
                    THEN 'valid'
                ELSE 'bad_check_digit' END AS class
    FROM (SELECT DISTINCT * FROM scans)
)
SELECT store_id, lane, count(*) AS scans, count(*) FILTER (class = 'valid') AS valid,
       count(*) FILTER (class = 'bad_check_digit') AS bad_check_digit,
       count(*) FILTER (class = 'bad_length') AS bad_length,
       count(*) FILTER (class = 'not_numeric') AS not_numeric,
       count(DISTINCT barcode) FILTER (class <> 'valid') AS distinct_bad_codes
FROM classed
GROUP BY ALL
