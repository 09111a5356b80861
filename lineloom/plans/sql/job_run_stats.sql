SELECT job_namespace, job_name, count(*) AS runs,
    count(*) FILTER (state = 'COMPLETE') AS completed, count(*) FILTER (state = 'FAIL') AS failed,
    count(*) FILTER (state = 'ABORT') AS aborted, count(*) FILTER (state = 'RUNNING') AS running,
    failed / nullif(runs - running, 0) AS failure_rate,
    sum(micros)::DOUBLE / count(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (
    SELECT *,
        CASE WHEN duration_seconds >= 0 THEN epoch_us(ended_at) - epoch_us(started_at) END AS micros
    FROM {{run_state}}
)
GROUP BY job_namespace, job_name
