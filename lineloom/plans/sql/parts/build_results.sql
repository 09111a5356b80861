SELECT invocation_id, finished_at, command, dataset_namespace, adapter, result,
    result ->> '$.unique_id' AS unique_id, result ->> '$.status' AS status,
    [p FOR p IN json_extract(manifest, format('$.parent_map."{}"', unique_id)) ->> '$[*]'
        IF starts_with(p, 'model.') OR starts_with(p, 'source.')] AS parents
FROM (
    SELECT *, unnest(results -> '$.results[*]') AS result,
        generate_subscripts(results -> '$.results[*]', 1) AS place
    FROM {{accepted_builds}}
)
QUALIFY row_number() OVER (PARTITION BY invocation_id, unique_id ORDER BY place) = 1
