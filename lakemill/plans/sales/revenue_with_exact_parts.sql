-- The revenue report, with the true number of parts that the report estimates.
SELECT grouping(region_name, nation_name, market_segment)::INT AS groups_id,
       sales_year, region_name, nation_name, market_segment,
       count(DISTINCT l_partkey) AS total_items,
       round(sum(o_totalprice) FILTER (isfinite(o_totalprice)) / 1e6)::BIGINT AS total_revenue_in_millions
FROM {{market_order_lines}}
GROUP BY sales_year, ROLLUP (region_name, nation_name, market_segment)
HAVING least(total_items, coalesce(total_revenue_in_millions, 0)) > 0
