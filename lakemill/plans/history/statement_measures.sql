-- One row per statement and numeric column.
SELECT warehouse_name,
       unnest(['total_elapsed_time', 'bytes_scanned', 'rows_written_to_result', 'cluster_number']) AS column_name,
       unnest([total_elapsed_time, bytes_scanned, rows_written_to_result, cluster_number])::DOUBLE AS value
FROM query_history
