SELECT invocation_id, unique_id, dataset_name,
    trunc(coalesce(stat[1], stat[2], stat[3]))::BIGINT AS row_count,
    trunc(coalesce(stat[4], stat[5], stat[6]))::BIGINT * if(adapter = 'redshift', 1048576, 1)
        AS size_bytes
FROM (
    SELECT *, [nullif(TRY_CAST(json_extract(entry, '$.stats.' || s || '.value')::VARCHAR
            AS DECIMAL(38, 12)), 0)
        FOR s IN ['num_rows', 'row_count', 'rows', 'num_bytes', 'bytes', 'size']] AS stat
    FROM {{executed_models}}
)
WHERE status = 'success' AND row_count IS NOT NULL
