SELECT run_id, facet_name, event_time, job_namespace, job_name, TRY_CAST(body AS JSON) AS facet
FROM (
    SELECT *, unnest(map_keys(run_facets)) AS facet_name, unnest(map_values(run_facets)) AS body
    FROM run_events
)
WHERE body IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, facet_name ORDER BY event_time DESC, event_id DESC) = 1
