WITH staff AS (
    SELECT emp_id, emp_name, dept, CASE WHEN isfinite(salary) THEN salary END AS salary FROM employees
)
SELECT dept,
       CASE WHEN salary < 50000 THEN 'low' WHEN salary <= 100000 THEN 'medium'
            WHEN salary > 100000 THEN 'high' END AS band,
       count(*) AS headcount, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dept) AS share
FROM staff
GROUP BY dept, band
