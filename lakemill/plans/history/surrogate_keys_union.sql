SELECT 2 * row_number() OVER (PARTITION BY succeeded ORDER BY start_time, query_id) - succeeded::INT AS id,
       if(succeeded, 'standard', 'transient') AS source_table, query_id
FROM (SELECT *, execution_status = 'SUCCESS' AS succeeded FROM query_history)
