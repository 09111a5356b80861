SELECT DISTINCT run_id, role, namespace, name FROM {{named_datasets}}
