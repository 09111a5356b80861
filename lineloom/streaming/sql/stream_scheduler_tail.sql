WITH records AS {{scheduler_records}}, runs AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY storage_id DESC) = 1
), steps AS (
    SELECT * FROM records
    WHERE is_step
    QUALIFY event_type = 'STEP_START'
        AND row_number() OVER (PARTITION BY run_id, step_key ORDER BY storage_id DESC) = 1
)
SELECT run_id, runs.job_name, runs.storage_id AS last_storage_id,
    count(steps.step_key)::INT AS open_step_count,
    coalesce(string_agg(steps.step_key, ',' ORDER BY steps.step_key), '') AS open_steps
FROM runs LEFT JOIN steps USING (run_id, run_records)
WHERE runs.is_step OR runs.event_type = 'RUN_START'
GROUP BY ALL
