SELECT job_namespace, job_name, first_seen, last_seen,
    f['documentation'] ->> '$.description' AS description, f['sql'] ->> '$.query' AS sql_query,
    f['sourceCodeLocation'] ->> '$.url' AS source_url,
    f['sourceCodeLocation'] ->> '$.version' AS source_version,
    f['sourceCode'] ->> '$.language' AS language,
    coalesce(f['sourceCode'] ->> '$.sourceCode', f['sourceCode'] ->> '$.source') AS source_code
FROM (
    SELECT job_namespace, job_name, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM run_events
    GROUP BY ALL
)
LEFT JOIN (
    SELECT namespace AS job_namespace, name AS job_name,
        map_from_entries(list((facet_name, TRY_CAST(facet_json AS JSON)))) AS f
    FROM {{latest_facets}}
    WHERE entity_kind = 'job'
    GROUP BY ALL
) USING (job_namespace, job_name)
