WITH words AS (
    SELECT doc_id, unnest(found) AS spaced, generate_subscripts(found, 1) AS place, len(found) AS total
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r]+[ \t\n\r]*') AS found FROM documents)
)
SELECT doc_id, chunk_size, ((place - 1) // chunk_size + 1)::INT AS chunk_no,
       string_agg(regexp_extract(spaced, '[^ \t\n\r]+'), ' ' ORDER BY place) AS content, count(*)::INT AS n_words,
       max(place) < max(total) AND NOT contains(arg_max(spaced, place), chr(10)) AS splits_line
FROM (SELECT *, unnest([100, 500]) AS chunk_size FROM words)
GROUP BY doc_id, chunk_size, chunk_no
