WITH split AS (
    SELECT path, list_transform(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS lines
    FROM drop_files WHERE path SIMILAR TO 'costs/.+_(0|[1-9]\d*)\.csv'
), records AS (
    SELECT path, lines[1] AS names, unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM split
), sent AS (
    SELECT path, regexp_extract(path, 'costs/(.+)_', 1) AS supplier,
           regexp_extract(path, '(\d+)\.csv$', 1)::INT AS delivery,
           row_number() OVER (PARTITION BY supplier ORDER BY delivery DESC) AS place
    FROM split
), usable AS (
    SELECT supplier, delivery, place, cells[list_position(names, 'sku')] AS sku,
           try_cast(regexp_extract(cells[list_position(names, 'units')], '^\+?\d+$') AS BIGINT) AS units,
           try_cast(regexp_extract(cells[list_position(names, 'case_cost')], '^\d{1,8}\.\d\d$') AS DECIMAL(10, 2))
               AS case_cost
    FROM records JOIN sent USING (path)
    WHERE len(cells) = len(names) AND sku IS NOT NULL AND units > 0 AND case_cost IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY path, sku)
), newer AS (
    SELECT *, (((200 * case_cost)::BIGINT + units) // (2 * units) * 0.01)::DECIMAL(10, 2) AS unit_cost
    FROM usable WHERE place = 1
)
SELECT supplier, sku, old_case_cost, case_cost, units, unit_cost,
       CASE WHEN old_case_cost IS NULL THEN 'new' WHEN case_cost IS NULL THEN 'removed'
            WHEN old_case_cost = case_cost THEN 'same' ELSE 'changed' END AS change,
       unit_cost IS NOT NULL AND row_number() OVER (PARTITION BY supplier ORDER BY unit_cost, sku) = 1 AS cheapest
FROM newer FULL JOIN (SELECT supplier, sku, case_cost AS old_case_cost FROM usable WHERE place = 2) USING (supplier, sku)
