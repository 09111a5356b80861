SELECT run_id, facet_name, event_time, job_namespace, job_name,
    facet ->> message_path AS message, facet ->> detail_path AS detail
FROM {{current_run_facets}}
JOIN (VALUES
    ('spark.exception', '$.message', '$.stackTrace'),
    ('lineage.error', '$.exception', NULL),
    ('bigQuery_error', '$.clientError', '$.parserError')
) AS kinds(facet_name, message_path, detail_path) USING (facet_name)
