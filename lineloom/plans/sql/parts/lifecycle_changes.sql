SELECT namespace, name, event_time, event_id, place, run_id,
    facet ->> '$.lifecycleStateChange' AS change,
    facet ->> '$.previousIdentifier.namespace' AS old_namespace,
    facet ->> '$.previousIdentifier.name' AS old_name
FROM (SELECT *, TRY_CAST(facets['lifecycleStateChange'] AS JSON) AS facet FROM {{named_datasets}})
WHERE role = 'output' AND change IN ('ALTER', 'CREATE', 'DROP', 'OVERWRITE', 'RENAME', 'TRUNCATE')
