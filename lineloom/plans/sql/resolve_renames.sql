WITH RECURSIVE renames AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id, place) AS n
    FROM {{lifecycle_changes}}
    WHERE change = 'RENAME' AND old_namespace IS NOT NULL AND old_name IS NOT NULL
), successors AS (
    SELECT a.n, min(b.n) AS successor
    FROM renames AS a
    JOIN renames AS b ON b.old_namespace = a.namespace AND b.old_name = a.name AND b.n > a.n
    GROUP BY a.n
), followed AS (
    SELECT old_namespace, old_name, max(n) AS n, 1 AS hops FROM renames GROUP BY 1, 2
    UNION ALL
    SELECT old_namespace, old_name, successor, hops + 1 FROM followed JOIN successors USING (n)
)
SELECT followed.old_namespace, followed.old_name, namespace AS current_namespace,
    name AS current_name, hops, event_time AS renamed_at
FROM followed JOIN renames USING (n) ANTI JOIN successors USING (n)
