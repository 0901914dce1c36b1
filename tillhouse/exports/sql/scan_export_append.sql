WITH split AS (
    SELECT path, list_transform(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS lines
    FROM drop_files WHERE path LIKE 'exports/%.csv'
), records AS (
    SELECT path, lines[1] AS names, unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM split
), texts AS (
    SELECT path, line_no, cells[list_position(names, 'store_id')] AS store_id, cells[list_position(names, 'sku')] AS sku,
           cells[list_position(names, 'qty')] AS q, cells[list_position(names, 'unit_price')] AS p,
           cells[list_position(names, 'scan_date')] AS d
    FROM records WHERE len(cells) = len(names)
)
SELECT path, line_no, store_id, sku, try_cast(q AS BIGINT) AS qty, try_cast(p AS DECIMAL(10, 2)) AS unit_price,
       try_cast(d AS DATE) AS scan_date
FROM texts
WHERE (q IS NULL OR q SIMILAR TO '[+-]?\d+' AND qty IS NOT NULL)
  AND (p IS NULL OR p SIMILAR TO '[+-]?\d{1,8}(\.\d\d?)?')
  AND (d IS NULL OR d SIMILAR TO '\d{4}-\d\d-\d\d' AND year(scan_date) > 0)
