-- Descends from the roots and from unknown parents; what that never reaches hangs on a loop.
WITH RECURSIVE links AS (
    SELECT run_id, facet ->> '$.run.runId' AS parent
    FROM (SELECT DISTINCT run_id FROM run_events) LEFT JOIN {{parent_facets}} USING (run_id)
), descent AS (
    SELECT run_id, if(parent IS NULL, 'root', 'external') AS outcome,
        coalesce(parent, run_id) AS root_run_id, if(parent IS NULL, 0, 1) AS depth
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT run_id FROM links)
    UNION ALL
    SELECT links.run_id, outcome, root_run_id, depth + 1
    FROM descent JOIN links ON links.parent = descent.run_id
)
SELECT run_id, coalesce(outcome, 'cycle') AS outcome, root_run_id, depth
FROM links LEFT JOIN descent USING (run_id)
