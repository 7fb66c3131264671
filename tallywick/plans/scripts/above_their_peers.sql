-- The campaigns, departments and employees that stand above the mean of their kind.
WITH campaign_totals AS (
    SELECT campaign, sum(clicks) AS clicks, sum(impressions) AS impressions
    FROM ads
    WHERE campaign IS NOT NULL
    GROUP BY campaign
),
campaign_rates AS (
    SELECT campaign, CAST(clicks AS DOUBLE) / nullif(impressions, 0) AS ctr
    FROM campaign_totals
),
staff AS (
    SELECT emp_id, dept, salary
    FROM employees
    WHERE abs(salary) < CAST('Infinity' AS DOUBLE)
),
recorded_pay AS (
    SELECT emp_id, avg(salary) AS mean_salary
    FROM (
        SELECT DISTINCT serial_no, emp_id, salary
        FROM salary_records
        WHERE emp_id IS NOT NULL AND abs(salary) < CAST('Infinity' AS DOUBLE)
    ) AS records
    GROUP BY emp_id
),
measures AS (
    SELECT 'campaign_ctr' AS measure, campaign AS subject, ctr AS value,
           (SELECT avg(ctr) FROM campaign_rates) AS peer_mean
    FROM campaign_rates
    UNION ALL
    SELECT 'department_pay', dept, mean_salary, (SELECT avg(salary) FROM staff)
    FROM (SELECT dept, avg(salary) AS mean_salary FROM staff WHERE dept IS NOT NULL GROUP BY dept) AS departments
    UNION ALL
    SELECT 'recorded_pay', CAST(emp_id AS STRING), mean_salary, (SELECT avg(mean_salary) FROM recorded_pay)
    FROM recorded_pay
    WHERE emp_id IN (SELECT emp_id FROM employees)
)
SELECT measure, subject, value, peer_mean
FROM measures
WHERE value > peer_mean;
