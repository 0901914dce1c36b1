WITH lines AS (
    SELECT path, unnest(string_split(content, chr(10))) AS line,
           generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_no
    FROM drop_files WHERE path LIKE 'receipts/%.txt'
), matched AS (
    SELECT path, line_no,
           regexp_extract(line, '^(.+?)(?: (\d+(?:\.\d+)?) ?(OZ|LB|CT|GAL|L|KG|G))? (\d+) @ (\d+\.\d{2})$',
                          ['name', 'size', 'unit', 'qty', 'price']) AS p,
           regexp_extract(line, '^(.+?) (\d+\.\d{2}) LB @ (\d+\.\d{2})/LB$', ['name', 'size', 'price']) AS w
    FROM lines WHERE line <> ''
), items AS (
    SELECT path, line_no, 'packed' AS kind, p.name AS name, nullif(p.size, '') AS size, nullif(p.unit, '') AS unit,
           try_cast(p.qty AS BIGINT) AS qty, try_cast(replace(p.price, '.', '') AS BIGINT) AS price_cents,
           try_cast(qty::HUGEINT * price_cents AS BIGINT) AS amount_cents
    FROM matched WHERE p.name <> ''
    UNION ALL
    SELECT path, line_no, 'weighed', w.name, w.size, 'LB', 1, try_cast(replace(w.price, '.', '') AS BIGINT) AS cents,
           try_cast((try_cast(replace(w.size, '.', '') AS HUGEINT) * cents + 50) // 100 AS BIGINT)
    FROM matched WHERE w.name <> ''
)
SELECT path, line_no, coalesce(kind, 'unparsed') AS kind, name, size, unit, qty, price_cents, amount_cents,
       coalesce(sum(amount_cents) OVER (PARTITION BY path), 0)::BIGINT AS receipt_cents
FROM matched LEFT JOIN (SELECT * FROM items WHERE amount_cents IS NOT NULL) USING (path, line_no)
