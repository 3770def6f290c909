WITH records AS (
    SELECT event_time,
           TRY_CAST(resource_attributes AS JSON) ->> '$."host.executable.name"' AS executable,
           TRY_CAST(resource_attributes AS JSON) ->> '$."host.query.id"' AS query_id,
           (TRY_CAST(record_json AS JSON) ->> '$.severity_text') IN ('ERROR', 'FATAL') AS is_error
    FROM telemetry_events
)
SELECT executable, execution_status, count(*) AS records, count(*) FILTER (is_error) AS error_records,
       count(DISTINCT query_id) AS queries, max(event_time) FILTER (is_error) AS last_error_time
FROM records LEFT JOIN query_history USING (query_id)
GROUP BY executable, execution_status
