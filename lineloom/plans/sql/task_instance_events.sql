WITH finished AS (
    SELECT instance_id, state, start_date, end_date, job_name, parent_run_id, registered_run_id,
        coalesce(registered_run_id, run_id) AS run_id
    FROM task_instances
    JOIN {{task_start_events}} USING (instance_id)
    LEFT JOIN (
        SELECT job_name, arg_max(run_id, event_id) AS registered_run_id,
            TRY_CAST(run_facets['parentRun'] AS JSON) ->> '$.run.runId' AS parent_run_id
        FROM run_events
        WHERE event_type = 'START'
        GROUP BY ALL
    ) USING (job_name, parent_run_id)
    WHERE end_date IS NOT NULL
)
SELECT instance_id, if(state IN ('success', 'skipped'), 'COMPLETE', 'FAIL') AS event_type,
    end_date AS event_time, job_name, parent_run_id, registered_run_id, run_id,
    NULL::TIMESTAMP AS nominal_start, NULL::TIMESTAMP AS nominal_end
FROM finished
UNION ALL
SELECT instance_id, 'START', coalesce(start_date, end_date), job_name, parent_run_id, NULL, run_id,
    start_date, end_date
FROM finished
WHERE registered_run_id IS NULL
