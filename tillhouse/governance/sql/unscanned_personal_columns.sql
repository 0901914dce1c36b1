WITH personal AS (
    SELECT * FROM (SELECT path, unnest(string_split(regexp_split_to_array(content, '\r?\n')[1], ',')) AS column_name
                   FROM drop_files WHERE path LIKE '%/%.csv')
    WHERE regexp_matches(column_name, 'email|phone|address|birth|postcode|card_last4')
)
SELECT 'v1' AS policy, * FROM personal WHERE path NOT LIKE 'exports/%'
UNION ALL SELECT 'v2', * FROM personal WHERE path NOT LIKE 'exports/%' AND path NOT LIKE 'corrections/%'
UNION ALL SELECT 'v3', * FROM personal WHERE path LIKE 'sandbox/%'
