WITH statements AS MATERIALIZED (
    SELECT e -> 'tags' AS tags,
           CASE WHEN json_type(e, '$.produced_rows') LIKE '%BIGINT' THEN try_cast(e ->> 'produced_rows' AS BIGINT) END
               AS produced
    FROM (SELECT CASE WHEN json_valid(line) THEN line END AS e
          FROM (SELECT DISTINCT unnest(regexp_split_to_array(content, '\r?\n')) AS line
                FROM drop_files WHERE path LIKE 'queries/%.jsonl'))
)
SELECT tags ->> 'store' AS store, tags ->> 'report' AS report, count(*) AS statements,
       coalesce(sum(produced), 0)::BIGINT AS produced_rows,
       count(*) FILTER (
           len(json_keys(tags)) > 20
           OR len(list_filter(json_keys(tags),
                              lambda k: length(k) NOT BETWEEN 1 AND 128 OR regexp_matches(k, '^@@|[-,:/=.]'))) > 0
           OR len(list_filter(json_extract(tags, '$.*'),
                              lambda v: json_type(v) = 'VARCHAR' AND length(v ->> '$') > 128)) > 0
       ) AS bad_statements
FROM statements
WHERE (tags ->> 'feature') = 'close'
GROUP BY 1, 2
