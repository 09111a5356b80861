WITH counted AS (
    SELECT *, count(*) FILTER (event_type <> 'STEP_START') OVER (
        PARTITION BY run_id, is_step, step_key ORDER BY storage_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step_ends
    FROM {{scheduler_records}}
), attempts AS (
    SELECT *, if(is_step, min(storage_id) OVER (
            PARTITION BY run_id, is_step, step_key, run_records, step_ends), NULL) AS opened_by,
        md5(concat_ws(chr(31), 'step', run_id, opened_by)) AS digest
    FROM counted
)
SELECT storage_id,
    CASE split_part(event_type, '_', 2) WHEN 'START' THEN 'START' WHEN 'SUCCESS' THEN 'COMPLETE'
        WHEN 'FAILURE' THEN 'FAIL' ELSE 'ABORT' END AS event_type,
    make_timestamp(replace(printf('%.6f', logged_at), '.', '')::BIGINT) AS event_time,
    coalesce(nullif(repository_name, ''), 'default') AS job_namespace,
    if(is_step, job_name || '.' || step_key, job_name) AS job_name,
    if(is_step, {{uuid_of_digest}}, attempts.run_id) AS run_id,
    if(is_step, attempts.run_id, NULL) AS parent_run_id, opened_by
FROM attempts
