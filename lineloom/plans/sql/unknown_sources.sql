WITH reports AS (
    SELECT *, TRY_CAST(run_facets['unknownSourceAttribute'] AS JSON) AS operators,
        TRY_CAST(run_facets['spark_unknown'] AS JSON) AS nodes
    FROM run_events
)
SELECT kind, source_name, count(DISTINCT run_id) AS runs,
    count(DISTINCT (job_namespace, job_name)) AS jobs, max(event_time) AS last_seen
FROM (
    SELECT *, 'operator' AS kind, unnest(operators ->> '$.unknownItems[*].name') AS source_name
    FROM reports
    UNION ALL SELECT *, 'plan_output', nodes ->> '$.output.description."@class"' FROM reports
    UNION ALL SELECT *, 'plan_input', unnest(nodes ->> '$.inputs[*].description."@class"')
    FROM reports
)
WHERE source_name IS NOT NULL
GROUP BY kind, source_name
