SELECT run_id, TRY_CAST(body AS JSON) AS facet
FROM (SELECT *, coalesce(run_facets['parent'], run_facets['parentRun']) AS body FROM run_events)
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
