SELECT warehouse_name, date_trunc('hour', start_time) AS active_hour FROM warehouse_metering
UNION
SELECT warehouse_name, date_trunc('hour', start_time) FROM query_history
