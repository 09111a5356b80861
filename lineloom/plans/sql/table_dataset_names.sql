WITH locations AS (
    SELECT execution_id, node_pos, provider, table_name, node_options, false AS is_file,
        coalesce(db_name, 'default') AS db, rtrim(node_options['warehouse'], '/') AS warehouse,
        if(provider = 'iceberg', node_options['catalog_type'], NULL) AS catalog_type,
        provider = 'hive' AND node_options['metastore_uris'] IS NOT NULL OR catalog_type = 'hive'
            AS by_metastore,
        nullif(CASE WHEN catalog_type = 'hadoop' THEN warehouse || '/' || db || '.' || table_name
            WHEN provider IN ('hive', 'delta') THEN coalesce(paths[1],
                warehouse || if(db = 'default', '/', '/' || db || '.db/') || table_name)
        END, '') AS location
    FROM command_log
    WHERE table_name IS NOT NULL AND provider IS DISTINCT FROM 'jdbc'
), identified AS (
    SELECT *, if(by_metastore, 'hive://' || nullif(
        regexp_extract(node_options['metastore_uris'], '^[^,/]*//([^,/]*)', 1), ''), namespace) AS home
    FROM {{named_locations}}
)
SELECT execution_id, node_pos, home IS NOT NULL AS supported, home AS namespace,
    CASE WHEN supported THEN if(by_metastore, db || '.' || table_name, name) END AS name,
    CASE WHEN supported AND provider = 'delta' THEN 'parquet'
        WHEN supported AND provider = 'iceberg'
            THEN replace(coalesce(node_options['format'], ''), 'iceberg/', '')
    END AS file_format
FROM identified
