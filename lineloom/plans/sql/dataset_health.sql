SELECT namespace, name, write_runs, failed_writes, last_written,
    (epoch_us((SELECT max(event_time) FROM run_events)) - epoch_us(last_written)) / 3.6e9
        AS age_hours,
    reader_jobs, coalesce(checks, 0)::BIGINT AS checks,
    coalesce(checks - passed, 0)::BIGINT AS failed_checks
FROM (
    SELECT namespace, name, count(*) FILTER (role = 'output') AS write_runs,
        count(*) FILTER (role = 'output' AND state = 'FAIL') AS failed_writes,
        max(ended_at) FILTER (role = 'output' AND state = 'COMPLETE') AS last_written,
        count(DISTINCT (job_namespace, job_name)) FILTER (role = 'input') AS reader_jobs
    FROM {{run_datasets}} JOIN {{run_state}} USING (run_id)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT namespace, name, sum(checks) AS checks, sum(passed) AS passed
    FROM {{assertion_pass_rate}}
    GROUP BY ALL
) USING (namespace, name)
