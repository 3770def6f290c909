(SELECT 'present' AS call_name, emp_id, performance_rating, salary, bonus FROM employees ORDER BY emp_id LIMIT 1)
UNION ALL
SELECT 'absent', emp_id, performance_rating, salary, bonus FROM employees
