SELECT DISTINCT 'distinct_keys' AS step, l_suppkey AS site_key, NULL::VARCHAR AS zip_code, NULL::VARCHAR AS city,
       NULL::DOUBLE AS amount
FROM lineitem
UNION ALL
SELECT 'filtered_sum', NULL, NULL, NULL, sum(l_quantity)
FROM lineitem WHERE l_suppkey IN (11, 2, 14) AND isfinite(l_quantity)
UNION ALL
SELECT 'group_count', NULL, zip_code, city, count(*)
FROM cardholders WHERE state IN ('NE', 'IA', 'TX') GROUP BY zip_code, city
