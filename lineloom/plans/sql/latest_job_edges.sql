WITH runs AS (
    SELECT run_id, arg_min(job_namespace, event_id) AS job_namespace,
        arg_min(job_name, event_id) AS job_name,
        coalesce(min(event_time) FILTER (event_type = 'START'), min(event_time)) AS started_at
    FROM run_events
    GROUP BY run_id
), newest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY job_namespace, job_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT job_namespace, job_name, role, namespace AS dataset_namespace, name AS dataset_name, run_id,
    started_at
FROM newest JOIN {{run_datasets}} USING (run_id)
