WITH sent AS (
    SELECT DISTINCT run_id, event_type, event_time, event_type = 'START' AS is_start,
        event_type IN ('COMPLETE', 'FAIL', 'ABORT') AS is_end
    FROM run_events
), runs AS (
    SELECT run_id, count(*) FILTER (is_start) AS starts, count(*) FILTER (is_end) AS ends,
        count(DISTINCT event_type) FILTER (is_end) AS end_types,
        min(event_time) FILTER (is_end) < min(event_time) FILTER (is_start) AS ends_early
    FROM sent
    GROUP BY run_id
)
SELECT run_id, violation, starts, ends
FROM runs, LATERAL (VALUES
    ('no_start', starts = 0), ('many_starts', starts > 1), ('no_end', ends = 0),
    ('many_ends', ends > 1), ('conflicting_ends', end_types > 1), ('end_before_start', ends_early)
) AS rules(violation, applies)
WHERE applies
