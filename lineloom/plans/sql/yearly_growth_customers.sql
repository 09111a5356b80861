WITH totals AS (
    SELECT o_custkey AS c_custkey, l_returnflag AS channel, year(o_orderdate) AS placed_in,
        sum(l_extendedprice * (1 - l_discount)) AS total
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE isfinite(l_extendedprice * (1 - l_discount))
    GROUP BY ALL
), growth AS (
    SELECT c_custkey, channel, later.total / earlier.total AS factor
    FROM totals AS earlier JOIN totals AS later USING (c_custkey, channel)
    WHERE earlier.placed_in = 1999 AND later.placed_in = 2000 AND earlier.total > 0
)
SELECT c_custkey, c_name, a.factor AS growth_a, n.factor AS growth_n, r.factor AS growth_r
FROM customer
JOIN growth AS a USING (c_custkey)
JOIN growth AS n USING (c_custkey)
JOIN growth AS r USING (c_custkey)
WHERE a.channel = 'A' AND n.channel = 'N' AND r.channel = 'R'
    AND n.factor > a.factor AND n.factor > r.factor
ORDER BY c_custkey
LIMIT 100
