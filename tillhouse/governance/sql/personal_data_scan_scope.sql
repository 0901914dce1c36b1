WITH catalog AS (
    SELECT split_part(path, '/', 1) AS folder, unnest(['v1', 'v2', 'v3']) AS policy,
           len(list_filter(string_split(split_part(content, chr(10), 1), ','),
                           lambda name: regexp_matches(name, 'email|phone|address|birth|postcode|card_last4'))) AS found
    FROM drop_files WHERE path LIKE '%/%.csv'
), judged AS (
    SELECT *, CASE policy WHEN 'v1' THEN folder = 'exports' WHEN 'v2' THEN folder IN ('exports', 'corrections')
                          ELSE folder <> 'sandbox' END AS scanned
    FROM catalog
)
SELECT policy, folder, scanned, count(*) AS files, sum(if(scanned, found, 0))::BIGINT AS personal_scanned,
       sum(if(scanned, 0, found))::BIGINT AS personal_missed
FROM judged
GROUP BY policy, folder, scanned
