WITH counted AS (
    SELECT place, facet_name, facet ->> '$._schemaURL' AS schema_url, count(*) AS uses
    FROM {{facet_entries}}
    WHERE schema_url IS NOT NULL
    GROUP BY ALL
)
SELECT place, facet_name, schema_url,
    regexp_replace(string_split(schema_url, '/')[-1], '\.json$', '') AS type_name,
    regexp_matches(schema_url, '/(\d+-\d+-\d+|v?\d+(\.\d+)+|[0-9a-f]{40})/') AS is_pinned,
    regexp_full_match(type_name, '[A-Z][A-Za-z0-9]*'
        || CASE place WHEN 'run' THEN 'Run' WHEN 'job' THEN 'Job' ELSE 'Dataset' END || 'Facet')
        AS is_well_named,
    uses
FROM counted
