WITH reports AS (
    SELECT run_id, namespace, name, event_time,
        coalesce(role_facets['dataQualityMetrics'], role_facets['dataQuality']) AS body,
        TRY_CAST(body AS JSON) AS report
    FROM {{named_datasets}}
    WHERE role = 'input' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, namespace, name
        ORDER BY event_time DESC, event_id DESC, place DESC) = 1
), per_column AS (
    SELECT *, unnest(map_entries(TRY_CAST(report -> '$.columnMetrics' AS MAP(VARCHAR, JSON)))) AS c
    FROM reports
), figures AS (
    SELECT run_id, namespace, name, event_time, '' AS column_name, metric, report -> metric AS v
    FROM reports, unnest(['rowCount', 'bytes']) AS names(metric)
    UNION ALL
    SELECT run_id, namespace, name, event_time, c.key, metric, c.value -> metric
    FROM per_column,
        unnest(['nullCount', 'distinctCount', 'sum', 'count', 'min', 'max']) AS names(metric)
    UNION ALL
    SELECT run_id, namespace, name, event_time, c.key, 'quantile_' || q.key, q.value
    FROM (
        SELECT *, unnest(map_entries(TRY_CAST(c.value -> '$.quantiles' AS MAP(VARCHAR, JSON)))) AS q
        FROM per_column
    )
)
SELECT run_id, namespace, name, column_name, metric, TRY_CAST(v::VARCHAR AS DOUBLE) AS value,
    event_time
FROM figures
WHERE value IS NOT NULL
