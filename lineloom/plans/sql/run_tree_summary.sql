SELECT root_run_id, bool_or(outcome = 'external') AS is_external,
    max(job_namespace) FILTER (depth = 0) AS job_namespace, max(job_name) FILTER (depth = 0) AS job_name,
    count(*) AS runs, count(*) FILTER (state = 'FAIL') AS failed,
    count(*) FILTER (state = 'RUNNING') AS running, max(depth) AS levels,
    min(started_at) AS started_at, if(running = 0, max(ended_at), NULL) AS finished_at
FROM {{run_roots}} JOIN {{run_state}} USING (run_id)
WHERE outcome <> 'cycle'
GROUP BY root_run_id
HAVING levels > 0
