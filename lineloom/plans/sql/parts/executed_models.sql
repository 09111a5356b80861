SELECT *
FROM {{build_results}} JOIN {{build_nodes}} USING (invocation_id, unique_id)
WHERE command IN ('run', 'build') AND section = 'nodes' AND starts_with(unique_id, 'model.')
    AND status IN ('success', 'error')
