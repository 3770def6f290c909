-- The line of each metered interval, and its number within its day. An incomplete interval has no line.
SELECT start_time::DATE AS report_date,
       warehouse_name || ': ' || round(credits_used, 2)::DECIMAL(18, 2) || ' credits' AS line,
       row_number() OVER (PARTITION BY report_date ORDER BY line IS NULL, warehouse_name, start_time, credits_used)
           AS line_no
FROM warehouse_metering
