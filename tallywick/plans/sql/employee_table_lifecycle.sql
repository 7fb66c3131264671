WITH latest AS (
    SELECT emp_id, salary, serial_no
    FROM salary_records
    WHERE emp_id IS NOT NULL AND isfinite(salary)
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY recorded_at DESC, serial_no DESC) = 1
)
SELECT emp_id, emp_name, age, gender, doj, dept, city, latest.salary,
       coalesce(latest.salary > avg(latest.salary) OVER (), false) AS above_mean
FROM employees LEFT JOIN latest USING (emp_id)
