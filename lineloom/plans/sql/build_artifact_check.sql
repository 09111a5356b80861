WITH parsed AS (
    SELECT invocation_id, catalog_json IS NOT NULL AS has_catalog,
        [TRY_CAST(t AS JSON) FOR t IN [manifest_json, run_results_json, catalog_json]] AS docs,
        [json_type(d) IS NOT DISTINCT FROM 'OBJECT' FOR d IN docs] AS readable,
        [coalesce(TRY_CAST(regexp_extract(d ->> '$.metadata.dbt_schema_version',
            '/v(\d+)\.json$', 1) AS HUGEINT), 0) FOR d IN docs] AS v,
        docs[2] ->> '$.args.which' AS command,
        CASE lower(profile.type)
            WHEN 'snowflake' THEN 'snowflake://' || profile.account
            WHEN 'bigquery' THEN 'bigquery'
            WHEN 'redshift' THEN 'redshift://' || profile.host || ':' || profile.port
            WHEN 'spark' THEN 'spark://' || profile.host || ':' || CASE
                WHEN profile.method = 'thrift' THEN coalesce(profile.port, 10001)
                WHEN profile.method IN ('http', 'odbc') THEN coalesce(profile.port, 443) END
        END AS dataset_namespace
    FROM build_artifacts
)
SELECT invocation_id,
    CASE WHEN NOT readable[1] OR NOT readable[2] OR has_catalog AND NOT readable[3]
            THEN 'unreadable'
        WHEN v[1] < 2 OR v[2] < 2 OR has_catalog AND v[3] < 1 THEN 'bad_version'
        WHEN dataset_namespace IS NULL THEN 'bad_profile'
        WHEN command IS NULL OR command NOT IN ('run', 'build', 'test') THEN 'bad_command'
        WHEN v[1] > 4 OR v[2] > 4 OR v[3] > 1 THEN 'newer' ELSE 'ok' END AS status,
    status IN ('ok', 'newer') AS accepted, command, dataset_namespace
FROM parsed
