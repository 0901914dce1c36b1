WITH terms AS (
    SELECT DISTINCT item_id, lower(trim(regexp_replace(text, '[ \t\n\r]+', ' ', 'g'))) AS term FROM benchmark
),
texts AS (SELECT doc_id, lower(trim(regexp_replace(text, '[ \t\n\r]+', ' ', 'g'))) AS plain FROM documents),
places AS (
    SELECT unnest([100, 500]) AS chunk_size, item_id, doc_id, term, string_split(plain, ' ') AS words,
           len(string_split(plain[:strpos(plain, term)], ' ')) - 1 AS first_word
    FROM (FROM terms WHERE term <> '') LEFT JOIN texts ON contains(plain, term)
),
judged AS (
    SELECT *, list_position([contains(array_to_string(words[n + 1:n + chunk_size], ' '), term)
                             FOR n IN range(0, len(words), chunk_size)], true) AS whole_in
    FROM places
)
SELECT chunk_size, item_id, doc_id,
       CASE WHEN doc_id IS NULL THEN 'missing' WHEN whole_in > 0 THEN 'whole' ELSE 'split' END AS status,
       coalesce(whole_in, first_word // chunk_size + 1)::INTEGER AS first_chunk,
       coalesce(whole_in, (first_word + len(string_split(term, ' ')) - 1) // chunk_size + 1)::INTEGER AS last_chunk
FROM judged
