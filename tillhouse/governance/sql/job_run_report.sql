WITH lines AS (
    SELECT DISTINCT path[:4] AS folder, unnest(regexp_split_to_array(content, '\r?\n')) AS line
    FROM drop_files WHERE path LIKE 'jobs/%.jsonl' OR path LIKE 'runs/%.jsonl'
), entries AS MATERIALIZED (
    SELECT folder, e ->> 'workspace_id' AS workspace_id, e ->> 'job_id' AS job_id, e ->> 'name' AS name,
           e ->> 'update_id' AS update_id, e ->> 'update_type' AS update_type, e ->> 'result_state' AS result_state,
           try_strptime(e ->> 'change_time', '%Y-%m-%dT%H:%M:%S') AS change_time,
           try_strptime(e ->> 'delete_time', '%Y-%m-%dT%H:%M:%S') AS delete_time,
           try_strptime(e ->> 'period_start', '%Y-%m-%dT%H:%M:%S') AS period_start,
           try_strptime(e ->> 'period_end', '%Y-%m-%dT%H:%M:%S') AS period_end
    FROM (SELECT folder, CASE WHEN json_valid(line) THEN line END AS e FROM lines)
), jobs AS (
    SELECT workspace_id, job_id, count(delete_time) > 0 AS deleted,
           first(name ORDER BY change_time DESC NULLS LAST, name DESC) FILTER (name IS NOT NULL) AS name
    FROM entries WHERE folder = 'jobs' GROUP BY ALL
), runs AS (
    SELECT workspace_id, job_id, update_id, sum(date_sub('second', period_start, period_end)) AS duration,
           max(update_type) AS update_type, max(result_state) AS state, max(period_end) AS ended
    FROM entries
    WHERE folder = 'runs' AND update_id IS NOT NULL AND period_end IS NOT NULL AND period_start >= '2026-11-01'
    GROUP BY ALL
)
SELECT name, count(DISTINCT (workspace_id, job_id)) AS job_ids,
       count(DISTINCT (workspace_id, job_id)) FILTER (deleted) AS deleted_ids, count(*) AS updates,
       count(*) FILTER (state = 'COMPLETED') AS completed, count(*) FILTER (state = 'FAILED') AS failed,
       count(*) FILTER (state = 'CANCELED') AS canceled, count(*) FILTER (state IS NULL) AS running,
       count(*) FILTER (update_type = 'FULL_REFRESH') AS full_refreshes, round(avg(duration))::BIGINT AS avg_seconds,
       max(duration)::BIGINT AS max_seconds,
       first(coalesce(state, 'RUNNING') ORDER BY ended DESC, coalesce(state, 'RUNNING') DESC) AS last_result
FROM runs JOIN jobs USING (workspace_id, job_id)
WHERE name LIKE 'store%'
GROUP BY name
