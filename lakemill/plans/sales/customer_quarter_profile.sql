-- Money is held in whole cents. (2a + sign(a) * b) // 2b is a / b rounded half away from zero.
WITH lines AS (
    SELECT *, sales_year AS order_year, quarter(o_orderdate)::INT AS order_quarter,
           (order_value * 100)::HUGEINT AS value,
           (TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(28, 2)) * 100)::HUGEINT AS price,
           (TRY_CAST(l_discount::VARCHAR AS DECIMAL(28, 2)) * 100)::HUGEINT AS discount,
           (TRY_CAST(l_tax::VARCHAR AS DECIMAL(28, 2)) * 100)::HUGEINT AS tax
    FROM {{market_order_lines}}
    JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey
), counted AS (
    SELECT *,
           count(p_brand) OVER (PARTITION BY c_custkey, order_year, order_quarter, p_brand) AS same_brand,
           count(p_type) OVER (PARTITION BY c_custkey, order_year, order_quarter, p_type) AS same_type,
           count(l_linestatus) OVER (PARTITION BY c_custkey, order_year, order_quarter, l_linestatus) AS same_mode
    FROM lines
)
SELECT c_custkey, order_year, order_quarter, c_name AS customer_name, c_acctbal AS account_balance,
       region_name, nation_name, market_segment,
       count(DISTINCT o_orderkey) AS total_orders,
       count(DISTINCT l_partkey) AS unique_parts_purchased,
       count(DISTINCT l_suppkey) AS unique_suppliers,
       count(DISTINCT p_brand) AS unique_brands,
       count(DISTINCT p_type) AS unique_manufacturers,
       count(DISTINCT l_linestatus) AS unique_shipping_modes,
       count(DISTINCT month(o_orderdate)) AS active_months,
       count(DISTINCT o_orderkey) FILTER (o_orderpriority = '1-URGENT') AS urgent_orders,
       count(DISTINCT o_orderkey) FILTER (o_orderpriority = '5-LOW') AS low_priority_orders,
       count(DISTINCT o_orderkey) FILTER (o_orderstatus = 'F') AS completed_orders,
       count(DISTINCT o_orderkey) FILTER (o_orderstatus = 'O') AS open_orders,
       count(DISTINCT o_orderkey) FILTER (l_returnflag = 'R') AS orders_with_returns,
       round(sum(value)::DECIMAL(28, 0) * 0.00000001, 2)::DECIMAL(18, 2) AS total_order_value_millions,
       round(sum(price)::DECIMAL(28, 0) * 0.00000001, 2)::DECIMAL(18, 2) AS total_extended_price_millions,
       round(sum(price * discount)::DECIMAL(27, 0) * 0.0000000001, 2)::DECIMAL(18, 2) AS total_discount_millions,
       round(sum(price * tax)::DECIMAL(27, 0) * 0.0000000001, 2)::DECIMAL(18, 2) AS total_tax_millions,
       (((2 * sum(value) + sign(sum(value)) * count(value)) // nullif(2 * count(value), 0))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS avg_order_value,
       (((2 * sum(price) + sign(sum(price)) * count(price)) // nullif(2 * count(price), 0))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS avg_line_item_value,
       sum(l_quantity) FILTER (isfinite(l_quantity)) AS total_quantity_ordered,
       avg(l_quantity) FILTER (isfinite(l_quantity)) AS avg_quantity_per_line,
       min(o_orderdate::DATE) AS first_order_date,
       max(o_orderdate::DATE) AS last_order_date,
       (max(o_orderdate::DATE) - min(o_orderdate::DATE))::INT AS customer_lifetime_days,
       first(p_brand ORDER BY same_brand DESC, p_brand) AS most_purchased_brand,
       first(p_type ORDER BY same_type DESC, p_type) AS most_used_manufacturer,
       first(l_linestatus ORDER BY same_mode DESC, l_linestatus) AS preferred_shipping_mode
FROM counted
GROUP BY c_custkey, order_year, order_quarter, c_name, c_acctbal, region_name, nation_name, market_segment
