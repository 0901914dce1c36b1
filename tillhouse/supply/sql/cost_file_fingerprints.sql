WITH split AS (
    SELECT path, list_transform(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS lines
    FROM drop_files WHERE path LIKE 'costs/%.csv'
), records AS (
    SELECT path, lines[1] AS names, unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1)::INT AS line_no
    FROM split
)
SELECT path, sha256(content) AS sha256, count(line_no) AS records,
       coalesce(sum(try_cast(regexp_extract(cells[list_position(names, 'case_cost')], '^\d{1,8}\.\d\d$')
                             AS DECIMAL(10, 2))) FILTER (len(cells) = len(names)), 0)::DECIMAL(18, 2) AS cost_total
FROM drop_files LEFT JOIN records USING (path)
WHERE path LIKE 'costs/%.csv'
GROUP BY path, content
