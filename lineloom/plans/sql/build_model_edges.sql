SELECT DISTINCT model.invocation_id, model.unique_id, parent_id, dataset_namespace,
    parent.dataset_name AS input_name, model.dataset_name AS output_name,
    parent.entry IS NOT NULL AS in_catalog
FROM (SELECT *, unnest(parents) AS parent_id FROM {{executed_models}}) AS model
JOIN {{build_nodes}} AS parent
    ON parent.invocation_id = model.invocation_id AND parent.unique_id = parent_id
    AND parent.section = if(starts_with(parent_id, 'model.'), 'nodes', 'sources')
