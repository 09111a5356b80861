WITH changes AS {{lifecycle_changes}}
SELECT namespace, name,
    CASE change WHEN 'DROP' THEN 'dropped' WHEN 'TRUNCATE' THEN 'truncated'
        WHEN 'RENAMED_AWAY' THEN 'renamed' ELSE 'live' END AS state,
    change AS last_change, event_time AS changed_at, run_id
FROM (
    SELECT namespace, name, change, event_time, event_id, place, run_id FROM changes
    UNION ALL
    SELECT old_namespace, old_name, 'RENAMED_AWAY', event_time, event_id, place, run_id
    FROM changes
    WHERE change = 'RENAME' AND old_namespace IS NOT NULL AND old_name IS NOT NULL
        AND (old_namespace <> namespace OR old_name <> name)
)
QUALIFY row_number() OVER (
    PARTITION BY namespace, name ORDER BY event_time DESC, event_id DESC, place DESC) = 1
