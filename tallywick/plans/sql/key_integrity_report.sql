SELECT 'claimants' AS table_name, 'casenum' AS column_name, casenum AS key_value, 'duplicate' AS problem,
       count(*) AS row_count
FROM claimants
GROUP BY casenum
HAVING count(*) > 1
UNION ALL
SELECT 'salary_records' AS table_name, 'serial_no' AS column_name, serial_no AS key_value, 'duplicate' AS problem,
       count(*) AS row_count
FROM salary_records
GROUP BY serial_no
HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'emp_id' AS column_name, emp_id AS key_value, 'duplicate' AS problem,
       count(*) AS row_count
FROM employees
GROUP BY emp_id
HAVING count(*) > 1
UNION ALL
SELECT 'salary_records', 'emp_id', emp_id, 'orphan', count(*)
FROM salary_records
WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM employees)
GROUP BY emp_id
UNION ALL
SELECT 'orders', 'o_custkey', o_custkey, 'orphan', count(*)
FROM orders
WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer)
GROUP BY o_custkey
