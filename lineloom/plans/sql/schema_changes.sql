WITH observed AS (
    SELECT namespace, name, event_id, event_time, TRY_CAST(facets['schema'] AS JSON) AS facet
    FROM {{named_datasets}}
    WHERE role = 'output' AND json_type(facet, '$.fields') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY namespace, name, event_id ORDER BY place DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, name ORDER BY event_time, event_id) AS n
    FROM observed
), fields AS (
    SELECT namespace, name, n, field ->> '$.name' AS field_name, field ->> '$.type' AS field_type
    FROM (
        SELECT *, unnest(facet -> '$.fields[*]') AS field,
            generate_subscripts(facet -> '$.fields[*]', 1) AS ordinal
        FROM numbered
    )
    WHERE field_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY namespace, name, n, field_name ORDER BY ordinal) = 1
), compared AS (
    SELECT namespace, name, n, field_name, was.field_type AS old_type, now.field_type AS new_type,
        CASE WHEN was.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed'
            WHEN old_type IS DISTINCT FROM new_type THEN 'retyped' END AS change
    FROM (SELECT * REPLACE (n + 1 AS n) FROM fields) AS was
    FULL JOIN fields AS now USING (namespace, name, n, field_name)
)
SELECT namespace, name, event_id, field_name, change, old_type, new_type, event_time AS changed_at
FROM compared JOIN numbered USING (namespace, name, n)
WHERE n > 1 AND change IS NOT NULL
