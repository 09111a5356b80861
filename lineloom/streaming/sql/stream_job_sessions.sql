WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY job_namespace, job_name ORDER BY event_time) + INTERVAL 30 MINUTE AS after_gap
    FROM run_events
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY job_namespace, job_name ORDER BY event_time) AS gaps
    FROM marked
)
SELECT job_namespace, job_name, min(event_time) AS first_event, max(event_time) AS last_event,
    count(*) AS events, count(*) FILTER (event_type = 'FAIL') AS fail_events
FROM numbered
GROUP BY job_namespace, job_name, gaps
