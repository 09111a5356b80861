WITH listed AS (
    SELECT DISTINCT validation_id, validated_at, suite_name,
        TRY_CAST(results_json AS JSON) -> '$[*]' AS results
    FROM validation_results
)
SELECT validation_id, position, validated_at, suite_name,
    result ->> '$.expectation_config.expectation_type' AS assertion,
    result ->> '$.expectation_config.kwargs.column' AS column_name,
    CASE (result -> '$.success')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
    coalesce(TRY_CAST((result -> '$.result.observed_value')::VARCHAR AS DOUBLE),
        TRY_CAST((result -> '$.result.unexpected_count')::VARCHAR AS DOUBLE)) AS observed
FROM (SELECT *, generate_subscripts(results, 1) - 1 AS position, unnest(results) AS result FROM listed)
