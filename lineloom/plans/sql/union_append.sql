SELECT o_custkey AS account_id, o_orderdate::DATE AS day FROM orders
UNION
SELECT user_id, ts::DATE FROM events
