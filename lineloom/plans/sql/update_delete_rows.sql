SELECT * REPLACE (if(o_orderstatus = 'P', '1-URGENT', o_orderpriority) AS o_orderpriority)
FROM orders
WHERE (o_orderstatus = 'F' AND o_orderdate < TIMESTAMP '1997-01-01') IS NOT TRUE
