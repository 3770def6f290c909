SELECT warehouse_name, query_id, total_elapsed_time
FROM query_history
WHERE total_elapsed_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY total_elapsed_time DESC, query_id DESC) <= 3
