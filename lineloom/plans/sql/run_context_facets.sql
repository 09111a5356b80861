SELECT run_id,
    f['externalQuery'] ->> '$.externalQueryId' AS external_query_id,
    f['externalQuery'] ->> '$.source' AS query_source,
    TRY_CAST((f['bigQuery_job'] -> '$.cached')::VARCHAR AS BOOLEAN) AS cached,
    TRY_CAST((f['bigQuery_job'] -> '$.billedBytes')::VARCHAR AS BIGINT) AS billed_bytes,
    f['dbt_version'] ->> '$.version' AS build_version,
    f['airflow_version'] ->> '$.operator' AS operator,
    f['airflow_version'] ->> '$.airflowVersion' AS scheduler_version,
    TRY_CAST((f['airflow_runArgs'] -> '$.externalTrigger')::VARCHAR AS BOOLEAN) AS external_trigger,
    f['spark_version'] ->> '$."spark-version"' AS engine_version,
    f['environment-properties'] ->> '$."environment-properties".user' AS environment_user,
    f['great_expectations_meta'] ->> '$.expectation_suite_name' AS suite_name,
    TRY_CAST((f['spark.output.stats'] -> '$.rowCount')::VARCHAR AS BIGINT) AS output_rows,
    TRY_CAST((f['spark.output.stats'] -> '$.size')::VARCHAR AS BIGINT) AS output_bytes
FROM (SELECT DISTINCT run_id FROM run_events)
LEFT JOIN (
    SELECT run_id, map_from_entries(list((facet_name, facet))) AS f
    FROM {{current_run_facets}}
    GROUP BY run_id
) USING (run_id)
