SELECT *, starts_with(event_type, 'STEP_') AS is_step,
    count(*) FILTER (NOT is_step) OVER (PARTITION BY run_id ORDER BY storage_id) AS run_records
FROM scheduler_log
WHERE regexp_full_match(run_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    AND job_name IS NOT NULL
    AND (event_type IN ('RUN_START', 'RUN_SUCCESS', 'RUN_FAILURE', 'RUN_CANCELED')
        OR event_type IN ('STEP_START', 'STEP_SUCCESS', 'STEP_FAILURE') AND step_key IS NOT NULL)
