SELECT job_id, fetched_at, TRY_CAST(document AS JSON) AS doc, doc -> '$.statistics.query' AS stats,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
        WHEN json_array_length(stats, '$.queryPlan') > 0 THEN 'query'
        WHEN (stats ->> '$.statementType') IN ('CREATE_VIEW', 'CREATE_TABLE', 'ALTER_TABLE')
            THEN 'ddl'
        WHEN (stats -> '$.cacheHit')::VARCHAR = 'true' THEN 'cached'
        WHEN (doc ->> '$.status.state') IS DISTINCT FROM 'DONE' THEN 'running'
        ELSE 'invalid' END AS job_class
FROM warehouse_jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) = 1
