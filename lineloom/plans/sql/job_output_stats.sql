SELECT execution_id, job_id, sum(records_written)::BIGINT AS row_count,
    sum(bytes_written)::BIGINT AS size_bytes, count(DISTINCT stage_id) AS stages, count(*) AS tasks
FROM (SELECT DISTINCT * FROM stage_metrics)
WHERE records_written IS NOT NULL OR bytes_written IS NOT NULL
GROUP BY ALL
