WITH touched AS {{run_datasets}}
SELECT i.namespace AS source_namespace, i.name AS source_name, o.namespace AS target_namespace,
    o.name AS target_name, count(*) AS runs, max(last_event) AS last_seen
FROM touched AS i
JOIN touched AS o USING (run_id)
JOIN (SELECT run_id, max(event_time) AS last_event FROM run_events GROUP BY run_id) USING (run_id)
WHERE i.role = 'input' AND o.role = 'output'
GROUP BY ALL
