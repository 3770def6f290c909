SELECT change_no, customer_id, change_no <> 2 AS accepted,
       CASE change_no
           WHEN 4 THEN final.mobile_number
           WHEN 3 THEN stored.mobile_number
           ELSE regexp_replace(stored.mobile_number, '[0-9]', 'X', 'g')
       END AS mobile_number,
       if(change_no = 4, final.ssn, 'xxx-xx-' || substring(stored.ssn, 8)) AS ssn
FROM (SELECT *, unnest([1, 2, 3, 4]) AS change_no FROM cardholders) AS stored
JOIN {{mask_partial_role}} AS final USING (customer_id)
