WITH versioned AS {{versioned_datasets}}, writes AS (
    SELECT * FROM versioned
    WHERE role = 'output'
    QUALIFY row_number() OVER (
        PARTITION BY namespace, name, version ORDER BY event_time, event_id) = 1
), reads AS (
    SELECT namespace, name, version, count(DISTINCT run_id) AS reader_runs
    FROM versioned
    WHERE role = 'input'
    GROUP BY ALL
)
SELECT namespace, name, version AS dataset_version,
    row_number() OVER (
        PARTITION BY namespace, name ORDER BY event_time, event_id, version) AS version_number,
    event_time AS written_at, run_id AS written_by, coalesce(reader_runs, 0) AS reader_runs
FROM writes LEFT JOIN reads USING (namespace, name, version)
