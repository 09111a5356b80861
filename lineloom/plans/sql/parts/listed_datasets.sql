-- Every entry of every event's inputs and outputs, named or not.
SELECT * EXCLUDE (entry), entry.namespace, entry.name, entry.facets, entry.role_facets
FROM (
    SELECT event_id, event_time, run_id, job_namespace, job_name, producer, 'input' AS role,
        generate_subscripts(inputs, 1) AS place,
        unnest([{namespace: i.namespace, name: i.name, facets: i.facets,
                 role_facets: i.input_facets} FOR i IN inputs]) AS entry
    FROM run_events
    UNION ALL
    SELECT event_id, event_time, run_id, job_namespace, job_name, producer, 'output',
        generate_subscripts(outputs, 1),
        unnest([{namespace: o.namespace, name: o.name, facets: o.facets,
                 role_facets: o.output_facets} FOR o IN outputs])
    FROM run_events
)
