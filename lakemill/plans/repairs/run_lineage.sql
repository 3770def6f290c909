SELECT event_log_id, query_id, customer_code, category,
       if(parent_query_id = query_id, query_id, NULL) AS parent_query_id,
       if(current_query_id = query_id, query_id, NULL) AS current_query_id,
       total_elapsed_time / 1000 AS elapsed_seconds,
       warehouse_name, warehouse_size, warehouse_type, cluster_number, execution_status
FROM (
    SELECT *, parent_query_id AS query_id FROM repair_runs
    UNION
    SELECT *, current_query_id FROM repair_runs
)
JOIN query_history USING (query_id)
