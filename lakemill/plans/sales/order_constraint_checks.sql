WITH checks(table_name, rule, column_name, checked_rows, bad_rows) AS (
    SELECT 'orders', 'primary_key', 'o_orderkey', count(*), count(*) FILTER (o_orderkey IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY o_orderkey) AS copies FROM orders)
    UNION ALL
    SELECT 'orders', 'not_null', 'o_orderdate', count(*), count(*) - count(o_orderdate) FROM orders
    UNION ALL
    SELECT 'orders', 'foreign_key', 'o_custkey', count(*), count(o_custkey) - count(c_custkey)
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'lineitem', 'primary_key', 'l_orderkey,l_linenumber', count(*),
           count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies FROM lineitem)
    UNION ALL
    SELECT 'lineitem', 'foreign_key', 'l_orderkey', count(*), count(l_orderkey) - count(o_orderkey)
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'lineitem', 'foreign_key', 'l_partkey', count(*), count(l_partkey) - count(p_partkey)
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
    UNION ALL
    SELECT 'lineitem', 'foreign_key', 'l_suppkey', count(*), count(l_suppkey) - count(s_suppkey)
    FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey
)
SELECT *, bad_rows = 0 AS passed FROM checks
