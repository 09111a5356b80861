WITH runs AS {{run_state}}, failing AS (
    SELECT job_namespace, job_name, run_id AS failed_run_id
    FROM runs
    WHERE state <> 'RUNNING'
    QUALIFY state = 'FAIL' AND row_number() OVER (
        PARTITION BY job_namespace, job_name ORDER BY ended_at DESC, run_id DESC) = 1
), own AS (
    SELECT DISTINCT job_namespace, job_name, failed_run_id, namespace, name
    FROM failing JOIN runs USING (job_namespace, job_name) JOIN {{run_datasets}} USING (run_id)
    WHERE role = 'output'
)
SELECT job_namespace, job_name, namespace AS dataset_namespace, name AS dataset_name,
    min(hops) AS hops, failed_run_id
FROM (
    SELECT *, 0 AS hops FROM own
    UNION ALL
    SELECT job_namespace, job_name, failed_run_id, downstream_namespace, downstream_name, hops
    FROM own JOIN {{dataset_closure}} ON upstream_namespace = namespace AND upstream_name = name
)
GROUP BY ALL
