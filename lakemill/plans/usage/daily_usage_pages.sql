SELECT report_date, (line_no + 99) // 100 AS page_no, printf('Daily Credit Usage Report - %s', report_date) AS subject,
       concat_ws(chr(10), printf('Credit Usage for %s:', report_date), string_agg(line, chr(10) ORDER BY line_no))
           AS body,
       count(*) AS line_count
FROM {{usage_report_lines}}
WHERE line IS NOT NULL
GROUP BY report_date, page_no
