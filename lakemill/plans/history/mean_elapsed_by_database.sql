WITH aged AS (
    SELECT *, row_number() OVER (ORDER BY start_time DESC, query_id DESC) AS age FROM query_history
)
SELECT last_n, database_name, count(*) AS queries,
       avg(total_elapsed_time) AS mean_elapsed_ms, avg(rows_written_to_result) AS mean_rows_written
FROM (SELECT *, unnest([1000, 1000000])::BIGINT AS last_n FROM aged)
WHERE age <= last_n
GROUP BY last_n, ROLLUP (database_name)
HAVING grouping(database_name) = 1 OR database_name IS NOT NULL
