WITH from_table AS (
    SELECT 'SYSADMIN' AS viewer_role, * FROM cardholders
    UNION ALL BY NAME
    SELECT 'USERADMIN' AS viewer_role, * FROM {{mask_partial_role}}
)
SELECT read_from, viewer_role, customer_id, ssn,
       if(read_from = 'view', '***PII FINANCE***', credit_card_number) AS credit_card_number,
       date_of_birth, mobile_number
FROM (SELECT *, unnest(['table', 'view']) AS read_from FROM from_table)
