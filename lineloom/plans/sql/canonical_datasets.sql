WITH spelled AS (
    SELECT namespace, name, count(DISTINCT event_id) AS events FROM {{named_datasets}} GROUP BY ALL
), located AS (
    SELECT *, regexp_extract(name, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*') AS inner_namespace,
        name[length(inner_namespace) + 1:] AS rest,
        regexp_replace(regexp_replace(coalesce(nullif(inner_namespace, ''), namespace),
            '^postgresql://', 'postgres://'), '://.*@', '://', 's') AS canonical_namespace
    FROM spelled
), renamed AS (
    SELECT *, CASE WHEN starts_with(canonical_namespace, 'snowflake://')
            THEN upper(replace(rest, 'ß', 'SS'))
        WHEN regexp_matches(canonical_namespace, '^(s3|gs|hdfs)://')
            THEN regexp_replace(rtrim(rest, '/'), '^/([^/]*)$', '\1')
        ELSE rest END AS canonical_name
    FROM located
)
SELECT namespace, name, canonical_namespace, canonical_name,
    canonical_namespace || CASE WHEN NOT contains(canonical_namespace, '://') THEN ':'
        WHEN starts_with(canonical_name, '/') THEN '' ELSE '/' END || canonical_name AS uri,
    events, count(*) OVER (PARTITION BY canonical_namespace, canonical_name) AS spellings
FROM renamed
