SELECT o_orderkey, o_totalprice,
       if(abs(round(price)) < 10000000000, round(price) + round(price * -0.1), NULL)::BIGINT AS final_price
FROM (SELECT *, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(28, 2)) AS price FROM orders)
