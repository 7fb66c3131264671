WITH typed AS (
    SELECT serial_no, gender, education_level, job_title,
           CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(age AS DOUBLE) END AS age,
           CASE WHEN isfinite(years_experience) THEN years_experience END AS years_experience,
           CASE WHEN isfinite(salary) THEN salary END AS salary
    FROM salary_records
),
filled AS (
    SELECT DISTINCT serial_no,
           coalesce(age, (SELECT avg(age) FROM typed)) AS age,
           coalesce(years_experience, (SELECT avg(years_experience) FROM typed)) AS years_experience,
           coalesce(salary, (SELECT avg(salary) FROM typed)) AS salary,
           coalesce(
               gender,
               (SELECT gender FROM salary_records WHERE gender IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           ) AS gender,
           coalesce(
               education_level,
               (SELECT education_level FROM salary_records WHERE education_level IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           ) AS education_level,
           coalesce(
               job_title,
               (SELECT job_title FROM salary_records WHERE job_title IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
           ) AS job_title
    FROM typed
),
fenced AS (
    SELECT *, quantile_cont(salary, 0.25) OVER () AS q1, quantile_cont(salary, 0.75) OVER () AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM filled
)
SELECT serial_no, age,
       lower(regexp_replace(gender, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS gender,
       lower(regexp_replace(education_level, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS education_level,
       lower(regexp_replace(job_title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS job_title,
       years_experience, salary, coalesce(salary NOT BETWEEN low AND high, false) AS is_outlier,
       least(greatest(salary, low), high) AS salary_capped
FROM fenced
