SELECT start_time::DATE AS usage_date, sum(credits_used)::DECIMAL(38, 9) AS credits,
       (credits * 4)::DECIMAL(38, 9) AS daily_cost
FROM warehouse_metering
WHERE start_time >= TIMESTAMP '2025-09-07 12:00:00'
GROUP BY usage_date
HAVING sum(credits_used) > 12.5
