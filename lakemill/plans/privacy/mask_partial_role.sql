SELECT customer_id,
       if(length(ssn) > 10, 'xxx-xx-' || substring(ssn, 8), '***MASKED***') AS ssn,
       if(length(card) > 4, lpad(right(card, 4), length(card)::INT, '*'), repeat('*', length(card)))
           AS credit_card_number,
       '***MASKED***' AS credit_card_provider,
       DATE '1900-01-01' AS date_of_birth,
       annual_income,
       '***-***-' || right(mobile_number, 4) AS mobile_number,
       if(upper(state) IN ('NY', 'CA'), gender, '*******') AS gender,
       state
FROM (SELECT *, credit_card_number AS card FROM cardholders)
