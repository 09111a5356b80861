SELECT instance_id, 'default' AS job_namespace, dag_id || '.' || task_id AS job_name,
    {{uuid_of_digest}} AS run_id, concat_ws('/', job_namespace, job_name, run_id) AS lineage_id,
    dag_run_id AS parent_run_id, job_name AS parent_job_name, execution_date AS nominal_start,
    next_execution_date AS nominal_end, coalesce(external_trigger, false) AS external_trigger
FROM (
    SELECT *, md5(concat_ws(chr(31), 'task', dag_id, task_id, dag_run_id, instance_id)) AS digest
    FROM task_instances
)
