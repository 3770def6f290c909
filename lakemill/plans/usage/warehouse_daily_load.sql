WITH metered AS (
    SELECT warehouse_name, start_time::DATE AS usage_date, sum(credits_used)::DECIMAL(38, 9) AS credits
    FROM warehouse_metering WHERE warehouse_name IS NOT NULL GROUP BY ALL
), ran AS (
    SELECT warehouse_name, start_time::DATE AS usage_date, count(*) AS statements,
           count(*) FILTER (execution_status = 'FAIL') AS failures, sum(total_elapsed_time)::BIGINT AS elapsed_ms
    FROM query_history WHERE warehouse_name IS NOT NULL GROUP BY ALL
)
SELECT warehouse_name, usage_date, credits, coalesce(statements, 0) AS queries,
       coalesce(failures, 0) AS failed_queries, elapsed_ms, credits::DOUBLE / statements AS credits_per_query
FROM metered FULL JOIN ran USING (warehouse_name, usage_date)
