SELECT invocation_id, event_type, if(event_type = 'START', started_at, finished_at) AS event_time,
    'dbt' AS job_namespace, 'dbt-run-' || project_name AS job_name, {{uuid_of_digest}} AS run_id,
    parent[1] AS parent_namespace, parent[2] AS parent_job_name, parent[3] AS parent_run_id
FROM (
    SELECT *, unnest(['START', 'COMPLETE']) AS event_type,
        md5(concat_ws(chr(31), 'build', invocation_id)) AS digest,
        if(len(string_split(parent_id, '/')) = 3, string_split(parent_id, '/'), NULL) AS parent
    FROM build_artifacts JOIN {{build_artifact_check}} USING (invocation_id)
)
WHERE event_type = 'START' OR accepted AND finished_at IS NOT NULL
