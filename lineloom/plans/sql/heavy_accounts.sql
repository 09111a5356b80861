SELECT o_custkey AS account_id, count(*) AS order_count,
    sum(TRY_CAST(o_totalprice AS DECIMAL(18, 2)))::DOUBLE AS balance
FROM orders
WHERE o_orderdate > TIMESTAMP '2000-01-01' AND o_custkey IS NOT NULL
GROUP BY o_custkey
HAVING order_count > 1000 OR balance > 100000
