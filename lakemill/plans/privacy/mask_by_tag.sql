SELECT viewer_role, customer_id, last_name, '***PII***' AS ssn, '***PII***' AS credit_card_number,
       if(viewer_role = 'SYSADMIN', mobile_number, '***-***-' || right(mobile_number, 4)) AS mobile_number
FROM (SELECT *, unnest(['SYSADMIN', 'PUBLIC']) AS viewer_role FROM cardholders)
