WITH visits AS (
    SELECT age, male, country, visit_time, clicked_on_ad,
           CASE WHEN isfinite(daily_time_on_site) THEN daily_time_on_site END AS stay,
           CASE WHEN isfinite(area_income) THEN area_income END AS income
    FROM ad_visits
),
quartiles AS (
    SELECT *,
           (SELECT quantile_cont(stay, [0.25, 0.75]) FROM visits) AS stay_q,
           (SELECT quantile_cont(age, [0.25, 0.75]) FROM visits) AS age_q,
           (SELECT quantile_cont(income, [0.25, 0.75]) FROM visits) AS income_q
    FROM visits
),
capped AS (
    SELECT clicked_on_ad, country,
           CASE WHEN regexp_full_match(visit_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN CAST(hour(try_strptime(visit_time, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) END AS "hour",
           CASE male WHEN 1 THEN 'male' WHEN 0 THEN 'female' END AS gender,
           CASE clicked_on_ad WHEN 1 THEN '1' WHEN 0 THEN '0' END AS clicked,
           CASE WHEN stay IS NOT NULL THEN least(
               greatest(stay, stay_q[1] - 1.5 * (stay_q[2] - stay_q[1])),
               stay_q[2] + 1.5 * (stay_q[2] - stay_q[1])
           ) END AS stay,
           CASE WHEN age IS NOT NULL THEN least(
               greatest(age, age_q[1] - 1.5 * (age_q[2] - age_q[1])),
               age_q[2] + 1.5 * (age_q[2] - age_q[1])
           ) END AS age,
           CASE WHEN income IS NOT NULL THEN least(
               greatest(income, income_q[1] - 1.5 * (income_q[2] - income_q[1])),
               income_q[2] + 1.5 * (income_q[2] - income_q[1])
           ) END AS income
    FROM quartiles
),
levels AS (
    SELECT dimension, level, count(*) AS visits, count(*) FILTER (clicked_on_ad = 1) AS clicks,
           avg(stay) AS mean_time, avg(age) AS mean_age, avg(income) AS mean_income
    FROM capped UNPIVOT (level FOR dimension IN ("hour", gender, country, clicked))
    GROUP BY dimension, level
)
SELECT *,
       CASE dimension
           WHEN 'hour' THEN
               row_number() OVER (PARTITION BY dimension ORDER BY clicks DESC, try_cast(level AS INTEGER)) = 1
           WHEN 'country' THEN
               mean_time IS NOT NULL
               AND row_number() OVER (PARTITION BY dimension ORDER BY mean_time DESC NULLS LAST, level) = 1
           ELSE false
       END AS is_top
FROM levels
