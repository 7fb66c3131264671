WITH records AS (
    SELECT DISTINCT serial_no, emp_id, CASE WHEN isfinite(salary) THEN salary END AS recorded_salary
    FROM salary_records
)
SELECT records.*, emp_name, dept, employees.emp_id IS NOT NULL AS owned
FROM employees RIGHT JOIN records ON records.emp_id = employees.emp_id
