WITH staff AS (
    SELECT emp_id, emp_name, dept, CASE WHEN isfinite(salary) THEN salary END AS salary FROM employees
),
flagged AS (
    SELECT *,
           coalesce(salary > (SELECT avg(salary) FROM staff AS peer WHERE peer.dept = staff.dept), false) AS above_dept,
           coalesce(salary > (SELECT avg(salary) FROM staff), false) AS above_company,
           coalesce(
               salary > (SELECT salary FROM staff WHERE emp_name = 'Orvel Tasmik' ORDER BY emp_id LIMIT 1), false
           ) AS above_colleague
    FROM staff
)
SELECT * FROM flagged WHERE above_dept OR above_company OR above_colleague
