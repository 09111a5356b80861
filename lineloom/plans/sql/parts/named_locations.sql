-- Names the rows of a relation `locations`, which has the columns `location` and `is_file`.
SELECT *, regexp_extract(location, '^([^:/]+):', 1) AS scheme,
    location[length(scheme) + if(scheme = '', 1, 2):] AS rest,
    regexp_extract(rest, '^//([^/]*)', 1) AS authority,
    regexp_replace(rest, '^//[^/]*', '') AS path,
    if(is_file, regexp_replace(rtrim(path, '/'), '/?[^/]*$', ''), rtrim(path, '/')) AS cut,
    if(cut = '' AND starts_with(path, '/'), '/', cut) AS folder,
    CASE WHEN scheme = '' THEN 'file' WHEN authority = '' THEN scheme
        ELSE scheme || '://' || authority END AS namespace,
    if(scheme = '', folder, regexp_replace(folder, '^/([^/]*)$', '\1')) AS name
FROM locations
