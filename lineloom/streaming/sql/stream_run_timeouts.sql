SELECT run_id, min(event_time) FILTER (event_type = 'START') AS started_at,
    started_at + INTERVAL 1 HOUR AS deadline,
    min(event_time) FILTER (event_type IN ('COMPLETE', 'FAIL', 'ABORT')) AS ended_at
FROM run_events
GROUP BY run_id
HAVING deadline < (SELECT max(event_time) FROM run_events)
    AND (ended_at IS NULL OR ended_at > deadline)
