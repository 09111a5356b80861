SELECT *, TRY_CAST(facets['version'] AS JSON) ->> '$.datasetVersion' AS version
FROM {{named_datasets}}
WHERE version IS NOT NULL
