WITH paths AS (
    SELECT * FROM {{dataset_closure}}
    WHERE upstream_namespace <> downstream_namespace OR upstream_name <> downstream_name
)
SELECT downstream_namespace AS namespace, downstream_name AS name,
    upstream_namespace AS source_namespace, upstream_name AS source_name, hops,
    regexp_matches(upstream_namespace, '^(file$|s3://|gs://|hdfs://)') AS file_like
FROM paths
ANTI JOIN paths AS feeding ON feeding.downstream_namespace = paths.upstream_namespace
    AND feeding.downstream_name = paths.upstream_name
