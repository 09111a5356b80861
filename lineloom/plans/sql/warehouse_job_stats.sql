SELECT job_id, job_class, figure[1] AS billed_bytes,
    if(figure[3] IS NULL, NULL, figure[2]) AS row_count,
    if(figure[2] IS NULL, NULL, figure[3]) AS size_bytes
FROM (
    SELECT *, [if(job_class = 'query', TRY_CAST(regexp_extract(v, '^\d+$') AS BIGINT), NULL)
        FOR v IN json_extract_string(stats, ['$.totalBytesBilled',
            '$.queryPlan[#-1].recordsWritten', '$.queryPlan[#-1].shuffleOutputBytes'])] AS figure
    FROM {{classified_jobs}}
)
