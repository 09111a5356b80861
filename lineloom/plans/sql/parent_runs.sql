WITH runs AS {{run_state}}, links AS (
    SELECT run_id, facet ->> '$.run.runId' AS parent_run_id,
        facet ->> '$.job.namespace' AS parent_namespace, facet ->> '$.job.name' AS parent_job_name
    FROM {{parent_facets}}
)
SELECT links.*,
    regexp_full_match(parent_run_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        AS parent_is_uuid,
    parent.run_id IS NULL AS orphan, own.state, parent.state AS parent_state,
    coalesce(parent_namespace, own.job_namespace) AS effective_namespace
FROM links
JOIN runs AS own ON own.run_id = links.run_id
LEFT JOIN runs AS parent ON parent.run_id = links.parent_run_id
WHERE parent_run_id IS NOT NULL
