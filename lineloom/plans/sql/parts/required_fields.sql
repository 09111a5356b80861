-- The fields that each facet needs besides _producer and _schemaURL.
SELECT facet_name, unnest(fields) AS field
FROM (VALUES
    ('nominalTime', ['nominalStartTime']),
    ('parent', ['run.runId', 'job.namespace', 'job.name']),
    ('parentRun', ['run.runId', 'job.namespace', 'job.name']),
    ('documentation', ['description']),
    ('sourceCodeLocation', ['type', 'url']),
    ('sourceCode', ['language', 'sourceCode']),
    ('sql', ['query']),
    ('lifecycleStateChange', ['lifecycleStateChange']),
    ('version', ['datasetVersion']),
    ('storage', ['storageLayer']),
    ('dataQualityMetrics', ['columnMetrics']),
    ('dataQualityAssertions', ['assertions']),
    ('outputStatistics', ['rowCount']),
    ('spark.output.stats', ['rowCount', 'size'])
) AS required (facet_name, fields)
