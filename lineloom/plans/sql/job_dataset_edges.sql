SELECT job_namespace, job_name, role, namespace AS dataset_namespace, name AS dataset_name,
    count(DISTINCT run_id) AS runs, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {{named_datasets}}
GROUP BY ALL
