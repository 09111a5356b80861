SELECT event_id, row_number() OVER (ORDER BY event_id) AS seq, job_name, run_id, event_type,
    event_time
FROM run_events
WHERE starts_with(job_name, 'billing')
