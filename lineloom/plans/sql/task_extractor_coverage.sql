SELECT operator_class,
    CASE WHEN operator_class IN ('FolderCopyOperator', 'PythonOperator') THEN 'custom'
        WHEN operator_class IN ('PostgresOperator', 'SnowflakeOperator', 'BigQueryOperator',
            'BigQueryExecuteQueryOperator', 'GreatExpectationsOperator') THEN 'built_in'
        WHEN operator_class = 'BashOperator' THEN 'code_only' ELSE 'none' END AS extractor,
    extractor IN ('code_only', 'none') AS unknown_source, count(*) AS instances,
    count(DISTINCT (dag_id, task_id)) AS tasks, max(execution_date) AS last_scheduled
FROM (SELECT * REPLACE (coalesce(operator_class, '') AS operator_class) FROM task_instances)
GROUP BY operator_class
