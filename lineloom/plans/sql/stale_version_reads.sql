WITH versioned AS {{versioned_datasets}}, first_writes AS (
    SELECT * FROM versioned
    WHERE role = 'output'
    QUALIFY row_number() OVER (
        PARTITION BY namespace, name, version ORDER BY event_time, event_id) = 1
), writes AS (
    SELECT *, row_number() OVER (
        PARTITION BY namespace, name ORDER BY event_time, event_id, version) AS n
    FROM first_writes
), reads AS (
    SELECT run_id, namespace, name, version AS read_version, min(event_time) AS read_at
    FROM versioned
    WHERE role = 'input'
    GROUP BY ALL
)
SELECT reads.*, arg_max(version, n) AS latest_version,
    max(n) - max(n) FILTER (version = read_version) AS versions_behind, versions_behind > 0 AS stale
FROM reads
LEFT JOIN writes
    ON writes.namespace = reads.namespace AND writes.name = reads.name AND event_time <= read_at
GROUP BY 1, 2, 3, 4, 5
