SELECT emp_id, performance_rating, salary,
       if(performance_rating = 5, round(salary * 0.03, 2), bonus)::DECIMAL(12, 2) AS bonus
FROM employees
