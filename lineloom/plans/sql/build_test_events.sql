WITH nodes AS {{build_nodes}}, tests AS (
    SELECT invocation_id, unique_id AS test_id, parents[-1] AS tested, command, dataset_namespace,
        node ->> '$.test_metadata.name' AS assertion,
        node ->> '$.test_metadata.kwargs.column_name' AS column_name,
        status IS NOT DISTINCT FROM 'pass' AS success,
        md5(concat_ws(chr(31), 'build-test', invocation_id, tested)) AS digest
    FROM {{build_results}} JOIN nodes USING (invocation_id, unique_id)
    WHERE command IN ('test', 'build') AND section = 'nodes' AND starts_with(unique_id, 'test.')
)
SELECT tests.invocation_id, test_id,
    home || '.' || tested[7:] || if(command = 'build', '.build.test', '') AS job_name,
    {{uuid_of_digest}} AS run_id, dataset_namespace, dataset_name, assertion, column_name, success
FROM tests JOIN nodes ON nodes.invocation_id = tests.invocation_id AND unique_id = tested
WHERE assertion IS NOT NULL AND section = 'nodes' AND starts_with(tested, 'model.')
