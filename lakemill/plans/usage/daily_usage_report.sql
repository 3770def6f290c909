SELECT report_date, printf('Daily Credit Usage Report - %s', report_date) AS subject,
       concat_ws(chr(10), printf('Credit Usage for %s:', report_date), string_agg(line, chr(10) ORDER BY line_no))
           AS body,
       count(line) AS line_count
FROM {{usage_report_lines}}
GROUP BY report_date
