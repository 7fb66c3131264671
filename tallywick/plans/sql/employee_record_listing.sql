WITH records AS (
    SELECT DISTINCT serial_no, emp_id, CASE WHEN isfinite(salary) THEN salary END AS recorded_salary
    FROM salary_records
),
people AS (
    SELECT emp_id, emp_name, city, count(*) OVER (PARTITION BY city) AS city_headcount FROM employees
),
listed AS (
    SELECT *, avg(recorded_salary) OVER (PARTITION BY emp_id) AS mean_recorded
    FROM people LEFT JOIN records USING (emp_id)
)
SELECT emp_id, serial_no, emp_name, city, recorded_salary, mean_recorded, max(mean_recorded) OVER () AS best_mean,
       city_headcount
FROM listed
