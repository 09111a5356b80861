SELECT run_id, kind AS event_type, event_id, event_time, job_namespace, job_name,
    count(*) OVER (PARTITION BY run_id, kind) - 1 AS dropped
FROM (SELECT *, coalesce(event_type, 'OTHER') AS kind FROM run_events)
QUALIFY row_number() OVER (PARTITION BY run_id, kind ORDER BY event_time DESC, event_id DESC) = 1
