SELECT place, facet_name,
    CASE WHEN facet_name IN ('nominalTime', 'parent', 'documentation', 'sourceCodeLocation',
            'sourceCode', 'sql', 'schema', 'dataSource', 'lifecycleStateChange', 'version',
            'storage', 'dataQualityMetrics', 'dataQualityAssertions', 'outputStatistics')
            THEN 'standard'
        WHEN regexp_full_match(facet_name, '[a-z][A-Za-z0-9]*(_[a-z][A-Za-z0-9]*)+') THEN 'custom'
        ELSE 'invalid' END AS status,
    count(*) AS uses, count(DISTINCT producer) AS producers
FROM {{facet_entries}}
GROUP BY place, facet_name
