WITH reports AS (
    SELECT *, coalesce(role_facets['outputStatistics'], facets['stats']) AS body
    FROM {{named_datasets}}
    WHERE role = 'output' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, namespace, name
        ORDER BY event_time DESC, event_id DESC, place DESC) = 1
), figures AS (
    SELECT *, [TRY_CAST(regexp_extract(v::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
        FOR v IN json_extract(TRY_CAST(body AS JSON), ['$.rowCount', '$.size'])] AS figure
    FROM reports
)
SELECT namespace, name, event_time::DATE AS day, count(*) AS writes,
    sum(figure[1])::BIGINT AS row_count, sum(figure[2])::BIGINT AS size_bytes
FROM figures
WHERE figure[1] IS NOT NULL
GROUP BY ALL
