WITH entries AS {{facet_entries}}
SELECT DISTINCT event_id, facet_name, field AS missing_field
FROM (
    SELECT *, unnest(['_producer', '_schemaURL']) AS field FROM entries
    UNION ALL BY NAME
    SELECT * FROM entries JOIN {{required_fields}} USING (facet_name)
)
WHERE (facet ->> ('$.' || field)) IS NULL AND (field <> 'sourceCode' OR (facet ->> '$.source') IS NULL)
