WITH cases AS (
    SELECT *, unnest([false, true]) AS raised, unnest([round(salary), round(salary * 1.1)])::BIGINT AS pay,
           round(tax_exemption)::BIGINT AS exempt,
           CASE tax_code WHEN 'A' THEN 0.10 WHEN 'B' THEN 0.15 WHEN 'C' THEN 0.20 ELSE 0.30 END AS rate
    FROM employees
), taxed AS (
    SELECT *, pay - 30000 - pay * rate - if((10 * exempt - 3 * pay) * sign(pay) > 0, exempt, 0) AS remaining,
           if(pay <> 0 AND exempt IS NOT NULL, round(greatest(remaining, 0)), NULL)::BIGINT AS income
    FROM cases
)
SELECT emp_id, salary, tax_code, tax_exemption,
       max(income) FILTER (NOT raised) AS taxable_income, max(income) FILTER (raised) AS taxable_income_raised
FROM taxed
GROUP BY emp_id, salary, tax_code, tax_exemption
