SELECT coalesce(o_orderkey, l_orderkey) AS order_key,
    coalesce(shipped, o_orderdate) AS last_updated_at,
    CASE WHEN l_orderkey IS NULL THEN 'kept' WHEN o_orderkey IS NULL THEN 'inserted'
        ELSE 'updated' END AS action
FROM (SELECT * FROM orders WHERE o_orderstatus IN ('O', 'F'))
FULL JOIN (
    SELECT l_orderkey, max(l_shipdate) AS shipped
    FROM lineitem
    GROUP BY l_orderkey
    HAVING shipped >= TIMESTAMP '2000-01-01'
) ON l_orderkey = o_orderkey
