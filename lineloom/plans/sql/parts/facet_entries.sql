-- Every entry of every facet map.
WITH listed AS {{listed_datasets}}
SELECT event_id, producer, place, unnest(map_keys(facets)) AS facet_name,
    TRY_CAST(unnest(map_values(facets)) AS JSON) AS facet
FROM (
    SELECT event_id, producer, 'run' AS place, run_facets AS facets FROM run_events
    UNION ALL SELECT event_id, producer, 'job', job_facets FROM run_events
    UNION ALL SELECT event_id, producer, 'dataset', facets FROM listed
    UNION ALL SELECT event_id, producer, role, role_facets FROM listed
)
