WITH named AS {{named_datasets}}, owners AS (
    SELECT 'run' AS entity_kind, run_id, '' AS namespace, '' AS name, run_facets AS facets,
        event_time, event_id, '' AS role, 0 AS place
    FROM run_events
    UNION ALL SELECT 'job', '', job_namespace, job_name, job_facets, event_time, event_id, '', 0
    FROM run_events
    UNION ALL SELECT 'dataset', '', namespace, name, facets, event_time, event_id, role, place
    FROM named
    UNION ALL SELECT role, run_id, namespace, name, role_facets, event_time, event_id, role, place
    FROM named
)
SELECT entity_kind, run_id, namespace, name,
    CASE sent_as WHEN 'parentRun' THEN 'parent' WHEN 'dataQuality' THEN 'dataQualityMetrics'
        ELSE sent_as END AS facet_name,
    facet_json, event_id
FROM (
    SELECT *, unnest(map_keys(facets)) AS sent_as, unnest(map_values(facets)) AS facet_json
    FROM owners
)
WHERE facet_json IS NOT NULL AND (sent_as = facet_name OR facets[facet_name] IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY entity_kind, run_id, namespace, name, facet_name
    ORDER BY event_time DESC, event_id DESC, role DESC, place DESC) = 1
