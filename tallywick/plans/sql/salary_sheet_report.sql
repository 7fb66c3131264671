WITH sheet AS (
    SELECT serial_no, job_title,
           CASE WHEN isfinite(salary) THEN salary
                ELSE (SELECT quantile_cont(salary, 0.5) FROM salary_records WHERE isfinite(salary)) END AS salary,
           coalesce(
               education_level,
               (SELECT education_level FROM salary_records WHERE education_level IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           ) AS education_level
    FROM salary_records
),
sections AS (
    SELECT 'top_salary' AS section, row_number() OVER (ORDER BY salary DESC NULLS LAST, serial_no) AS place,
           job_title AS label, salary AS value
    FROM sheet
    QUALIFY place <= 5
    UNION ALL
    SELECT 'education', row_number() OVER (ORDER BY count(*) DESC, education_level NULLS LAST),
           education_level, count(*)
    FROM sheet
    GROUP BY education_level
    UNION ALL
    SELECT 'lowest_mean', row_number() OVER (ORDER BY avg(salary), job_title) AS place, job_title, avg(salary)
    FROM sheet
    WHERE job_title IS NOT NULL
    GROUP BY job_title
    QUALIFY place <= 3
)
SELECT section, CAST(place AS INTEGER) AS place, label, value FROM sections
