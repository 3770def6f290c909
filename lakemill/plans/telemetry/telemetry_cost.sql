SELECT (((sum(telemetry_bytes) * 200 + sign(sum(telemetry_bytes)) * 1048576) // 2097152)::BIGINT * 0.01)
           ::DECIMAL(38, 2) AS total_mb,
       round(sum(telemetry_credits), 5)::DECIMAL(38, 5) AS total_credits,
       round(total_credits * 3, 2)::DECIMAL(38, 2) AS total_dollars
FROM warehouse_metering
