WITH finished AS (
    SELECT * FROM {{classified_jobs}} WHERE job_class IN ('query', 'ddl', 'cached')
), touched AS (
    SELECT DISTINCT job_id, role, 'bigquery' AS data_source, t ->> '$.projectId' AS table_catalog,
        t ->> '$.datasetId' AS table_schema, t ->> '$.tableId' AS table_name
    FROM (
        SELECT job_id, 'input' AS role, unnest(stats -> '$.referencedTables[*]') AS t FROM finished
        UNION ALL
        SELECT job_id, 'output', doc -> '$.configuration.query.destinationTable' FROM finished
    )
)
SELECT job_id, role, data_source AS dataset_namespace,
    table_catalog || '.' || table_schema || '.' || table_name AS dataset_name, field_count,
    if(role = 'output', row_count, NULL) AS row_count,
    if(role = 'output', size_bytes, NULL) AS size_bytes
FROM touched
JOIN {{warehouse_job_stats}} USING (job_id)
LEFT JOIN {{table_schemas}} USING (data_source, table_catalog, table_schema, table_name)
WHERE dataset_name IS NOT NULL
