SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, job_namespace,
    coalesce(event_type, 'OTHER') AS event_type, count(*) AS events,
    count(*) FILTER (received_at > event_time + INTERVAL 10 MINUTE) AS late_events
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM run_events
)
GROUP BY ALL
