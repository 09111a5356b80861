WITH reports AS (
    SELECT *, coalesce(role_facets['dataQualityAssertions'], facets['dataQualityAssertions'],
        role_facets['greatExpectations_assertions']) AS body
    FROM {{named_datasets}}
    WHERE role = 'input' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, namespace, name
        ORDER BY event_time DESC, event_id DESC, place DESC) = 1
), listed AS (
    SELECT namespace, name, coalesce(item ->> '$.column', '') AS column_name,
        coalesce(item ->> '$.assertion', item ->> '$.expectationType') AS assertion,
        event_time::DATE AS day, (item -> '$.success')::VARCHAR AS success
    FROM (SELECT *, unnest(TRY_CAST(body AS JSON) -> '$.assertions[*]') AS item FROM reports)
)
SELECT namespace, name, column_name, assertion, day, count(*) AS checks,
    count(*) FILTER (success = 'true') AS passed, passed / checks AS pass_rate
FROM listed
WHERE assertion IS NOT NULL AND success IN ('true', 'false')
GROUP BY 1, 2, 3, 4, 5
