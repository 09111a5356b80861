WITH locations AS (
    SELECT execution_id, node_pos, provider = 'files' AS is_file, unnest(paths) AS location
    FROM command_log
    WHERE provider IN ('files', 'directory')
)
SELECT DISTINCT execution_id, node_pos, namespace, name
FROM {{named_locations}}
WHERE location <> ''
