SELECT unnest(['orders', 'customer']) AS dataset_name, *,
    row_count >= 1 AND null_names = 0 AS success
FROM (
    SELECT count(*) AS row_count, count(DISTINCT c_custkey) AS distinct_customers,
        count(*) - count(c_name) AS null_names,
        sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS total_price
    FROM orders JOIN customer ON c_custkey = o_custkey
)
