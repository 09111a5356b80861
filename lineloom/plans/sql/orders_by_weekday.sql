SELECT o_orderdate AS order_placed_on, isodow(o_orderdate)::INT AS iso_weekday,
    (dayofweek(o_orderdate) + 1)::INT AS sunday_weekday, count(*) AS orders_placed
FROM orders
GROUP BY o_orderdate
