SELECT invocation_id, unique_id, field_name,
    if(entry IS NULL, declared[field_name] ->> '$.data_type', found[field_name] ->> '$.type')
        AS field_type,
    declared[field_name] ->> '$.description' AS description,
    if(entry IS NULL, 'manifest', 'catalog') AS origin
FROM (
    SELECT *, unnest(json_keys(coalesce(entry, node), '$.columns')) AS field_name,
        TRY_CAST(node -> '$.columns' AS MAP(VARCHAR, JSON)) AS declared,
        TRY_CAST(entry -> '$.columns' AS MAP(VARCHAR, JSON)) AS found
    FROM {{build_nodes}}
    WHERE section = 'sources' OR starts_with(unique_id, 'model.')
)
