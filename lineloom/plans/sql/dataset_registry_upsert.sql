SELECT namespace, name, first_seen, last_seen, f['dataSource'] ->> '$.uri' AS source_uri,
    f['documentation'] ->> '$.description' AS description,
    f['version'] ->> '$.datasetVersion' AS dataset_version,
    if(map_contains(f, 'storage'), f['storage'] ->> '$.storageLayer',
        f['tableProvider'] ->> '$.provider') AS storage_layer,
    if(map_contains(f, 'storage'), f['storage'] ->> '$.fileFormat',
        f['tableProvider'] ->> '$.format') AS file_format,
    coalesce(storage_layer NOT IN ('iceberg', 'delta')
        OR file_format NOT IN ('parquet', 'orc', 'avro', 'json', 'csv', 'text', 'xml'), false)
        AS unusual_storage
FROM (
    SELECT namespace, name, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM {{named_datasets}}
    GROUP BY ALL
)
LEFT JOIN (
    SELECT namespace, name, map_from_entries(list((facet_name, TRY_CAST(facet_json AS JSON)))) AS f
    FROM {{latest_facets}}
    WHERE entity_kind = 'dataset'
    GROUP BY ALL
) USING (namespace, name)
