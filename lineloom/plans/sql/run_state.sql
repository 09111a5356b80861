SELECT run_id, job_namespace, job_name,
    CASE WHEN failed IS NOT NULL THEN 'FAIL' WHEN aborted IS NOT NULL THEN 'ABORT'
        WHEN completed IS NOT NULL THEN 'COMPLETE' ELSE 'RUNNING' END AS state,
    started_at, coalesce(failed, aborted, completed) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, events
FROM (
    SELECT run_id, arg_min(job_namespace, event_id) AS job_namespace,
        arg_min(job_name, event_id) AS job_name, count(*) AS events,
        min(event_time) FILTER (event_type = 'START') AS started_at,
        min(event_time) FILTER (event_type = 'FAIL') AS failed,
        min(event_time) FILTER (event_type = 'ABORT') AS aborted,
        min(event_time) FILTER (event_type = 'COMPLETE') AS completed
    FROM run_events
    GROUP BY run_id
)
