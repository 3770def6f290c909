WITH totals AS (
    SELECT count(*) AS size, sum(performance_rating) AS before, max(performance_rating) > 2 AS lifts,
           count(*) FILTER (performance_rating < 3) AS low,
           if(lifts, sum(if(performance_rating < 3, 4, performance_rating)), before) AS after
    FROM employees
), statements AS (
    SELECT unnest([1, 2, 3, 4]) AS statement_no,
           unnest([size, if(lifts, low, NULL), if(lifts, 0, NULL), size]) AS rows_affected,
           unnest([size, size, size, 0]) AS table_rows,
           unnest([before, after, after, NULL])::BIGINT AS value_sum
    FROM totals
)
SELECT statement_no, rows_affected, rows_affected > 0 AS found, rows_affected = 0 AS not_found, table_rows, value_sum
FROM statements
