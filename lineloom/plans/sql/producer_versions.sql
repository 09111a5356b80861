SELECT producer, nullif(regexp_extract(producer, '/integration/([^/]*)', 1), '') AS integration,
    nullif(regexp_extract(producer, '/tree/([^/]*)', 1), '') AS release, count(*) AS events,
    count(DISTINCT run_id) AS runs, count(DISTINCT (job_namespace, job_name)) AS jobs,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM run_events
GROUP BY producer
