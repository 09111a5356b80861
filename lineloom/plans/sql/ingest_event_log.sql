SELECT inbox_id, run_id IS NOT NULL AS accepted, event_type, event_time, run_id, job_namespace,
    job_name, input_count, output_count
FROM event_inbox
LEFT JOIN (
    SELECT inbox_id, coalesce(event_type, 'OTHER') AS event_type, event_time, run_id,
        job_namespace, job_name, len(inputs)::INT AS input_count, len(outputs)::INT AS output_count
    FROM {{checked_payloads}}
    WHERE len(violations) = 0
) USING (inbox_id)
