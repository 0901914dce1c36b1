WITH split AS (
    SELECT path, list_transform(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS lines
    FROM drop_files WHERE path LIKE 'exports/%.csv' OR path LIKE 'corrections/%.csv'
), records AS (
    SELECT path, lines[1] AS names, unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM split
), typed AS (
    SELECT path LIKE 'corrections/%' AS corrected, cells[list_position(names, 'store_id')] AS store_id,
           try_cast(regexp_extract(cells[list_position(names, 'qty')], '^[+-]?\d+$') AS BIGINT) AS qty,
           try_cast(regexp_extract(cells[list_position(names, 'scan_date')], '^\d{4}-\d\d-\d\d$') AS DATE) AS scan_date
    FROM records WHERE len(cells) = len(names)
), weighted AS (
    SELECT *, CASE WHEN mode = 'using' AND (store_id IS NULL OR scan_date IS NULL) THEN if(corrected, run, 1)
                   ELSE (corrected = bool_or(corrected) OVER (PARTITION BY store_id, scan_date))::INT END AS copies
    FROM (SELECT *, unnest(['using', 'using', 'on', 'on']) AS mode, unnest([1, 2, 1, 2]) AS run FROM typed)
)
SELECT mode, run, store_id, scan_date, sum(copies)::BIGINT AS lines, coalesce(sum(qty * copies), 0)::BIGINT AS units
FROM weighted
GROUP BY ALL
