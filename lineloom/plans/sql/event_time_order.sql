SELECT job_namespace, job_name, count(*) AS events,
    count(*) - count(DISTINCT event_time) AS repeated_times,
    count(*) FILTER (event_time < earlier) AS backward_steps,
    repeated_times = 0 AND backward_steps = 0 AS in_order
FROM (
    SELECT *,
        lag(event_time) OVER (PARTITION BY job_namespace, job_name ORDER BY event_id) AS earlier
    FROM run_events
)
GROUP BY job_namespace, job_name
