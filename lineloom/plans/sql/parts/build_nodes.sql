SELECT invocation_id, section, unique_id, manifest -> path AS node,
    if(json_type(listing, path) = 'OBJECT', listing -> path, NULL) AS entry,
    (node ->> '$.database') || '.' || (node ->> '$.schema') AS home,
    home || '.' || (node ->> '$.name') AS dataset_name
FROM (
    SELECT *, format('$.{}."{}"', section, unique_id) AS path
    FROM (
        SELECT *, unnest(json_keys(manifest, '$.' || section)) AS unique_id
        FROM {{accepted_builds}}, unnest(['nodes', 'sources']) AS sections(section)
    )
)
WHERE json_type(node) = 'OBJECT'
