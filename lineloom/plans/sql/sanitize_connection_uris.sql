WITH split AS (
    SELECT instance_id, regexp_extract(conn_uri,
        '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)\??([^#]*)(.*)',
        ['scheme', 'authority', 'path', 'query', 'fragment']) AS uri
    FROM task_instances
    WHERE conn_uri IS NOT NULL
), filtered AS (
    SELECT *, [p FOR p IN string_split(uri.query, '&') IF regexp_matches(p, '(?s)^[^=]*=.') AND (
        regexp_matches(p, '^extra__snowflake__(warehouse|account|database)=') OR NOT
        regexp_matches(p, '^[^=]*(aws_access_key_id|aws_secret_access_key|extra__snowflake__)'))
    ] AS kept
    FROM split
)
SELECT instance_id,
    regexp_replace(nullif(lower(uri.scheme), ''), '^postgresql$', 'postgres') || '://'
    || lower(string_split(uri.authority, '@')[-1]) || uri.path
    || if(len(kept) = 0, '', '?' || array_to_string(kept, '&')) || uri.fragment AS clean_uri
FROM filtered
