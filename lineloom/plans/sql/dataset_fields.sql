WITH schemas AS (
    SELECT namespace, name, TRY_CAST(facet_json AS JSON) -> '$.fields[*]' AS fields
    FROM {{latest_facets}}
    WHERE entity_kind = 'dataset' AND facet_name = 'schema'
)
SELECT namespace, name, ordinal::INT AS ordinal, field ->> '$.name' AS field_name,
    field ->> '$.type' AS field_type, field ->> '$.description' AS description
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal FROM schemas)
WHERE field_name IS NOT NULL
