SELECT run_id, events, coalesce(input_count, 0)::INT AS input_count,
    coalesce(output_count, 0)::INT AS output_count,
    coalesce(array_to_string(list_sort(list_distinct(run_keys)), ','), '') AS run_facet_names,
    coalesce(array_to_string(list_sort(list_distinct(job_keys)), ','), '') AS job_facet_names
FROM (
    SELECT run_id, count(*) AS events, flatten(list(map_keys(run_facets))) AS run_keys,
        flatten(list(map_keys(job_facets))) AS job_keys
    FROM run_events
    GROUP BY run_id
)
LEFT JOIN (
    SELECT run_id, count(*) FILTER (role = 'input') AS input_count,
        count(*) FILTER (role = 'output') AS output_count
    FROM {{run_datasets}}
    GROUP BY run_id
) USING (run_id)
