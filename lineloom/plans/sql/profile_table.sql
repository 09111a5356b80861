WITH cells AS (
    SELECT column_name, cell.exact, if(isfinite(cell.number), cell.number, NULL) AS number
    FROM (
        SELECT {exact: COLUMNS(*)::VARCHAR, number: CASE
            WHEN typeof(COLUMNS(*)) IN ('INTEGER', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) END}
        FROM lineitem
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count, row_count - count(exact) AS null_count,
    count(exact) AS value_count, count(DISTINCT exact) AS distinct_count, sum(number) AS sum_value,
    min(number) AS min_value, max(number) AS max_value, quantile_cont(number, 0.25) AS q25,
    quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75
FROM (DESCRIBE lineitem) LEFT JOIN cells USING (column_name)
GROUP BY column_name
