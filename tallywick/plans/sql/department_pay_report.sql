WITH staff AS (
    SELECT emp_id, emp_name, dept, CASE WHEN isfinite(salary) THEN salary END AS salary FROM employees
)
SELECT dept, count(*) AS headcount, avg(salary) AS mean_salary, max(salary) AS top_salary,
       first(emp_id ORDER BY salary DESC, emp_id) FILTER (salary IS NOT NULL) AS top_emp_id,
       first(emp_name ORDER BY salary DESC, emp_id) FILTER (salary IS NOT NULL) AS top_emp_name,
       (list(DISTINCT salary ORDER BY salary DESC) FILTER (salary IS NOT NULL))[2] AS second_salary,
       avg(salary) IS NOT NULL
           AND row_number() OVER (ORDER BY avg(salary) DESC NULLS LAST, dept NULLS LAST) = 1 AS best_paying
FROM staff
GROUP BY dept
