WITH counted AS (
    SELECT facet_name, count(*) AS uses,
        nullif(regexp_extract(facet ->> '$._schemaURL', '/(\d+-\d+-\d+)/', 1), '') AS written
    FROM {{facet_entries}}
    GROUP BY ALL
), numbered AS (
    SELECT *, string_split(written, '-')::HUGEINT[] AS own FROM counted
)
SELECT facet_name, coalesce(written, 'unknown') AS version, uses,
    CASE WHEN own[1] <> newest[1] THEN 'breaking' WHEN own[2] <> newest[2] THEN 'maybe'
        WHEN own[3] <> newest[3] THEN 'compatible' WHEN own = newest THEN 'current'
    END AS compatibility
FROM (SELECT *, max(own) OVER (PARTITION BY facet_name) AS newest FROM numbered)
