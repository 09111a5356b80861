SELECT namespace, name, column_name, metric, run_id, event_time, value,
    lag(value) OVER (PARTITION BY namespace, name, column_name, metric
        ORDER BY event_time, run_id) AS previous_value,
    value - previous_value AS change, change / nullif(abs(previous_value), 0) AS relative_change
FROM {{column_quality_metrics}}
QUALIFY previous_value IS NOT NULL
