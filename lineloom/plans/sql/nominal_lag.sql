WITH scheduled AS (
    SELECT run_id, job_namespace, job_name,
        make_timestamp(epoch_us(TRY_CAST(facet ->> '$.nominalStartTime' AS TIMESTAMPTZ)))
            AS nominal_start,
        make_timestamp(epoch_us(TRY_CAST(facet ->> '$.nominalEndTime' AS TIMESTAMPTZ)))
            AS nominal_end
    FROM {{current_run_facets}}
    WHERE facet_name = 'nominalTime'
)
SELECT scheduled.*, (epoch_us(started_at) - epoch_us(nominal_start)) / 1e6 AS lag_seconds,
    (epoch_us(lead(nominal_start) OVER job) - epoch_us(nominal_end)) / 1e6 AS gap_seconds,
    CASE sign(gap_seconds) WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap' WHEN 0 THEN 'contiguous'
    END AS continuity
FROM scheduled JOIN (SELECT run_id, started_at FROM {{run_state}}) USING (run_id)
WHERE nominal_start IS NOT NULL
WINDOW job AS (PARTITION BY job_namespace, job_name ORDER BY nominal_start, run_id)
