SELECT row_number() OVER (ORDER BY start_time, query_id) AS place,
       query_id, query_text, execution_status, warehouse_name, start_time
FROM query_history
WHERE query_text ILIKE '%car_repairs%'
  AND execution_status IN ('SUCCESS', 'FAIL')
  AND start_time BETWEEN TIMESTAMP '2025-08-01' AND TIMESTAMP '2025-09-01'
  AND warehouse_name IS NOT NULL
