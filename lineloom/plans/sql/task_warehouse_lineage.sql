SELECT instance_id, job_name, job_id,
    if(job_id IS NULL, 'no_job_id', coalesce(job_class, 'not_found')) AS outcome, billed_bytes,
    row_count, coalesce(input_count, 0)::INT AS input_count, output_name
FROM (
    SELECT instance_id, dag_id || '.' || task_id AS job_name, query_ids[1] AS job_id
    FROM task_instances
    WHERE operator_class IN ('BigQueryOperator', 'BigQueryExecuteQueryOperator')
)
LEFT JOIN {{warehouse_job_stats}} USING (job_id)
LEFT JOIN (
    SELECT job_id, count(*) FILTER (role = 'input') AS input_count,
        max(dataset_name) FILTER (role = 'output') AS output_name
    FROM {{warehouse_job_lineage}}
    GROUP BY job_id
) USING (job_id)
