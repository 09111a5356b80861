SELECT account_id, currency, received::DOUBLE AS received, sent::DOUBLE AS sent,
    (coalesce(totals.received, 0) - coalesce(totals.sent, 0))::DOUBLE AS balance
FROM (
    SELECT c_custkey AS account_id, o_orderpriority AS currency,
        sum(TRY_CAST(o_totalprice AS DECIMAL(18, 2))) FILTER (o_orderstatus = 'F') AS received,
        sum(TRY_CAST(o_totalprice AS DECIMAL(18, 2))) FILTER (o_orderstatus = 'O') AS sent
    FROM orders JOIN customer ON c_custkey = o_custkey
    WHERE o_orderstatus IN ('F', 'O') AND o_orderpriority IS NOT NULL
    GROUP BY ALL
) AS totals
