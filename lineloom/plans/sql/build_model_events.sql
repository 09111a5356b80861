SELECT invocation_id, unique_id,
    CASE WHEN moment = 'started_at' THEN 'START' WHEN status = 'success' THEN 'COMPLETE'
        ELSE 'FAIL' END AS event_type,
    if(timing IS NULL, finished_at,
        make_timestamp(epoch_us(TRY_CAST(timing ->> moment AS TIMESTAMPTZ)))) AS event_time,
    home || '.' || unique_id[7:] || if(command = 'build', '.build.run', '') AS job_name,
    {{uuid_of_digest}} AS run_id, dataset_namespace,
    if(event_type = 'FAIL', NULL, dataset_name) AS output_name,
    coalesce(len(parents), 0)::INT AS input_count
FROM (
    SELECT *, unnest(['started_at', 'completed_at']) AS moment,
        [t FOR t IN json_extract(result, '$.timing[*]') IF (t ->> '$.name') = 'execute'][1]
            AS timing,
        md5(concat_ws(chr(31), 'build-model', invocation_id, unique_id)) AS digest
    FROM {{executed_models}}
)
