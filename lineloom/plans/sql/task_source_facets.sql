SELECT instance_id, dag_id || '.' || task_id AS job_name,
    regexp_replace(CASE
        WHEN starts_with(repo_url, 'git@') THEN 'https://' || regexp_replace(repo_url[5:], ':', '/')
        WHEN starts_with(repo_url, 'https://') THEN repo_url END, '\.git$', '') AS repo_https,
    repo_https || '/blob/' || nullif(commit_id, '') || '/' || nullif(file_path, '') AS source_url,
    CASE operator_class WHEN 'BashOperator' THEN 'bash' WHEN 'PythonOperator' THEN 'python'
    END AS language,
    if(language IS NULL, NULL, source_code) AS source_code
FROM task_instances
