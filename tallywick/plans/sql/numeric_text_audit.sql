WITH cells AS (
    SELECT column_name, nullif(cell, '') AS value,
           NOT regexp_full_match(value, '(?i)[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[ \t-\r]*|[+-]?inf(inity)?') AS bad
    FROM salary_records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (age, gender, education_level, job_title))
)
SELECT column_name, count(value) AS present, count(*) FILTER (bad) AS not_numeric, min(value) FILTER (bad) AS example
FROM cells
GROUP BY column_name
