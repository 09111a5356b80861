WITH spellings AS (
    SELECT namespace, name, producer, count(*) AS mentions, max(event_time) AS last_seen,
        split_part(namespace, ':', 1) AS scheme, string_split(name, '.') AS parts
    FROM {{named_datasets}}
    GROUP BY ALL
), judged AS (
    SELECT *,
        CASE WHEN scheme IN ('postgres', 'redshift', 'hive', 'kafka')
                THEN regexp_full_match(namespace, '\w+://[^:/]+:\d+')
            WHEN scheme IN ('snowflake', 'gs', 's3') THEN regexp_full_match(namespace, '\w+://[^:/]+')
            WHEN scheme = 'hdfs' THEN regexp_full_match(namespace, 'hdfs://[^:/]+(:\d+)?')
            WHEN scheme IN ('bigquery', 'file') THEN namespace = scheme
        END AS authority_fits,
        CASE WHEN scheme IN ('postgres', 'redshift', 'snowflake', 'bigquery', 'hive')
                THEN len(parts) = if(scheme = 'hive', 2, 3) AND NOT list_contains(parts, '')
            WHEN scheme = 'kafka' THEN regexp_full_match(name, '[\w.-]+')
            WHEN scheme IN ('gs', 's3', 'hdfs', 'file') THEN name = '/' OR right(name, 1) NOT IN ('', '/')
        END AS name_fits
    FROM spellings
)
SELECT * FROM (
    SELECT namespace, name, producer,
        unnest([
            if(authority_fits IS NULL, 'unknown_scheme', NULL),
            if(contains(namespace, '@'), 'user_in_namespace', NULL),
            if(NOT authority_fits, 'bad_authority', NULL),
            if(regexp_matches(name, '^[A-Za-z][A-Za-z0-9+.-]*://'), 'uri_as_name', NULL),
            if(NOT name_fits, 'bad_name', NULL),
            if(scheme = 'snowflake' AND regexp_matches(name, '\p{Ll}'), 'not_upper_case', NULL)
        ]) AS problem,
        mentions, last_seen
    FROM judged
)
WHERE problem IS NOT NULL
