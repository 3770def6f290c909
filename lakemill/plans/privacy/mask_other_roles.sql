WITH seen AS (
    SELECT cardholders.*, credit_card_provider, unnest([
               'SYSADMIN 03:00', 'ACCOUNTADMIN 17:00', 'PUBLIC 08:59', 'PUBLIC 16:59', 'ANALYST 09:00', 'ANALYST 17:00'
           ]) AS viewer
    FROM cardholders JOIN {{card_provider_backfill}} USING (customer_id)
), judged AS (
    SELECT *, split_part(viewer, ' ', 1) AS viewer_role, split_part(viewer, ' ', 2) AS viewed_at,
           viewer_role IN ('SYSADMIN', 'ACCOUNTADMIN') AS is_admin
    FROM seen
)
SELECT viewer_role, viewed_at, customer_id,
       if(is_admin, ssn, '***MASKED***') AS ssn,
       if(is_admin, credit_card_number, '****************') AS credit_card_number,
       if(is_admin, credit_card_provider, '***MASKED***') AS credit_card_provider,
       if(is_admin, date_of_birth, DATE '1900-01-01') AS date_of_birth,
       if(is_admin OR viewed_at BETWEEN '09:00' AND '16:59', annual_income, -1)::DECIMAL(12, 2) AS annual_income,
       if(is_admin, mobile_number, '***-***-' || right(mobile_number, 4)) AS mobile_number,
       if(is_admin OR viewer_role = 'PUBLIC' AND upper(state) IN ('NY', 'CA'), gender, '*******') AS gender,
       state
FROM judged
