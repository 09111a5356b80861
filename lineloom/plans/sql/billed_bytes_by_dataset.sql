SELECT fetched_at::DATE AS day, coalesce(written, '') AS dataset_name, count(*) AS jobs,
    count(*) FILTER (job_class = 'cached') AS cached_jobs,
    coalesce(sum(billed_bytes), 0)::BIGINT AS billed_bytes
FROM {{classified_jobs}}
JOIN {{warehouse_job_stats}} USING (job_id, job_class)
LEFT JOIN (
    SELECT job_id, dataset_name AS written FROM {{warehouse_job_lineage}} WHERE role = 'output'
) USING (job_id)
WHERE job_class IN ('query', 'ddl', 'cached')
GROUP BY ALL
