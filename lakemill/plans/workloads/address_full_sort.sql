SELECT customer_id, zip_code, city, state, address_line1,
       row_number() OVER (ORDER BY zip_code NULLS LAST, city DESC NULLS FIRST, customer_id) AS sort_pos
FROM cardholders
