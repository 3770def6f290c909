SELECT o_orderkey, o_totalprice, o_totalprice + -0.1::DOUBLE * o_totalprice AS final_price,
       final_price > 0 AND NOT isnan(final_price) AS is_positive
FROM orders
