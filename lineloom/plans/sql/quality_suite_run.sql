WITH figures AS (
    SELECT count(*) AS lines, count(*) - count(l_partkey) AS no_part,
        count(DISTINCT l_linenumber) AS line_numbers,
        (SELECT count(l_orderkey) FROM (
            SELECT l_orderkey FROM lineitem GROUP BY 1 HAVING count(*) > 1)) AS repeated_orders,
        sum(quantity) AS total, min(quantity) AS smallest, max(price) AS dearest,
        quantile_cont(quantity, 0.5) AS typical, quantile_cont(price, 0.95) AS tail,
        count(DISTINCT l_returnflag) FILTER (l_returnflag NOT IN ('A', 'N')) AS other_flags
    FROM (
        SELECT *, if(isfinite(l_quantity), l_quantity, NULL) AS quantity,
            if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price
        FROM lineitem
    )
)
SELECT expectation_id, column_name, observed::DOUBLE AS observed,
    coalesce(observed BETWEEN low AND high, false) AS success
FROM figures, LATERAL (VALUES
    (1, NULL, lines, 1000, 'infinity'::DOUBLE), (2, NULL, lines, 60000, 60000),
    (3, 'l_partkey', no_part, 0, 0), (4, 'l_linenumber', line_numbers, 1, 10),
    (5, 'l_orderkey', repeated_orders, 0, 0), (6, 'l_quantity', total, 1000, 200000),
    (7, 'l_quantity', smallest, 0, 200), (8, 'l_extendedprice', dearest, 500, 5000),
    (9, 'l_quantity', typical, 20, 30), (10, 'l_extendedprice', tail, 0, 100000),
    (11, 'l_returnflag', other_flags, 0, 0)
) AS suite(expectation_id, column_name, observed, low, high)
