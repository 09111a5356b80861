SELECT event_id, ts, user_id, event_type, value
FROM events
QUALIFY CASE WHEN event_type = 'error' THEN ts >= TIMESTAMP '2024-01-15'
    WHEN event_type IN ('click', 'view') AND bool_or(value >= 50) OVER (PARTITION BY event_type)
        THEN value >= 50
    ELSE true END
