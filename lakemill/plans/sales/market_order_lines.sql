-- The lines of the orders of 1990 to 1999, with the customer's market.
SELECT orders.*, lineitem.*, c_custkey, c_name, c_acctbal,
       year(o_orderdate)::INT AS sales_year,
       r_name AS region_name, n_name AS nation_name, c_mktsegment AS market_segment,
       TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS order_value
FROM orders
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
JOIN lineitem ON l_orderkey = o_orderkey
WHERE year(o_orderdate) BETWEEN 1990 AND 1999
