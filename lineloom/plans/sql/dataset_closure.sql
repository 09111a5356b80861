-- Breadth first: each row holds the datasets that one origin first reaches after so many hops.
WITH RECURSIVE edges AS (
    SELECT [source_namespace, source_name] AS source, [target_namespace, target_name] AS target
    FROM {{dataset_edges}}
), levels AS (
    SELECT source AS origin, list(target) AS reached, list(target) AS seen, 1 AS hops
    FROM edges
    GROUP BY source
    UNION ALL
    SELECT origin, list(DISTINCT target), any_value(seen) || list(DISTINCT target), hops + 1
    FROM (SELECT *, unnest(reached) AS source FROM levels) JOIN edges USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY origin, hops
)
SELECT origin[1] AS upstream_namespace, origin[2] AS upstream_name,
    node[1] AS downstream_namespace, node[2] AS downstream_name, hops
FROM (SELECT *, unnest(reached) AS node FROM levels)
