SELECT row_number() OVER (ORDER BY query_id DESC)::INT AS place,
       query_id, query_text, warehouse_name, start_time, total_elapsed_time
FROM query_history
WHERE execution_status = 'FAIL'
QUALIFY place <= 10
