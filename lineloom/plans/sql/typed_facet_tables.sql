WITH known AS (
    SELECT 'run' AS entity_kind, unnest([
        'nominalTime', 'parent', 'externalQuery', 'bigQuery_job', 'bigQuery_error', 'dbt_version',
        'airflow_version', 'airflow_runArgs', 'unknownSourceAttribute', 'great_expectations_meta',
        'spark_version', 'spark.logicalPlan', 'spark_unknown', 'spark.exception', 'lineage.error',
        'spark.output.stats', 'environment-properties']) AS facet_name
    UNION ALL SELECT 'job', unnest(['documentation', 'sql', 'sourceCode', 'sourceCodeLocation'])
    UNION ALL SELECT 'dataset', unnest(['schema', 'dataSource', 'documentation', 'version',
        'lifecycleStateChange', 'storage', 'tableProvider', 'stats', 'dataQualityAssertions'])
    UNION ALL SELECT 'input',
        unnest(['dataQualityMetrics', 'dataQualityAssertions', 'greatExpectations_assertions'])
    UNION ALL SELECT 'output', 'outputStatistics'
), parsed AS (
    SELECT *, TRY_CAST(facet_json AS JSON) AS facet
    FROM {{latest_facets}} JOIN known USING (entity_kind, facet_name)
), judged AS (
    SELECT entity_kind, facet_name,
        bool_and(coalesce(json_type(facet) = 'OBJECT' AND CASE
            WHEN field IS NULL THEN true
            WHEN field = 'nominalStartTime'
                THEN TRY_CAST(facet ->> '$.nominalStartTime' AS TIMESTAMPTZ) IS NOT NULL
            WHEN field IN ('rowCount', 'size')
                THEN TRY_CAST(CAST(facet -> ('$.' || field) AS VARCHAR) AS DOUBLE) % 1 = 0
            WHEN field = 'assertions' THEN json_type(facet, '$.assertions') = 'ARRAY'
            WHEN field = 'columnMetrics' THEN json_type(facet, '$.columnMetrics') = 'OBJECT'
            WHEN field = 'sourceCode' THEN coalesce(facet ->> '$.sourceCode', facet ->> '$.source') IS NOT NULL
            ELSE (facet ->> ('$.' || field)) IS NOT NULL
        END, false)) AS usable
    FROM parsed LEFT JOIN {{required_fields}} USING (facet_name)
    GROUP BY entity_kind, run_id, namespace, name, facet_name
)
SELECT entity_kind, facet_name, count(*) FILTER (usable) AS typed, count(*) FILTER (NOT usable) AS rejected
FROM judged
GROUP BY ALL
