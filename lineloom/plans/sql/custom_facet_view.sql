SELECT run_id, event_time, facet ->> '$.costCenter' AS cost_center,
    TRY_CAST((facet -> '$.cpuSeconds')::VARCHAR AS DOUBLE) AS cpu_seconds,
    CASE WHEN json_type(facet, '$.tags') = 'ARRAY'
        THEN coalesce(array_to_string(facet ->> '$.tags[*]', ','), '') END AS tags
FROM {{current_run_facets}}
WHERE facet_name = 'platform_cost' AND cost_center IS NOT NULL
