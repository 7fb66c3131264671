WITH visits AS (
    SELECT clicked_on_ad, daily_time_on_site, CAST(age AS DOUBLE) AS age, area_income, daily_internet_usage,
           CAST(male AS DOUBLE) AS male
    FROM ad_visits
),
cells AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS grand_mean,
           avg(x) OVER (PARTITION BY feature, clicked_on_ad) AS class_mean
    FROM (SELECT * FROM visits WHERE isfinite(CAST(COLUMNS(*) AS DOUBLE)))
    UNPIVOT (x FOR feature IN (daily_time_on_site, age, area_income, daily_internet_usage, male))
),
scores AS (
    SELECT feature, count(*) AS n, count(DISTINCT clicked_on_ad) AS k,
           sum((class_mean - grand_mean) ** 2) / nullif(k - 1, 0)
               / nullif(sum((x - class_mean) ** 2) / nullif(n - k, 0), 0) AS f_value
    FROM cells
    GROUP BY feature
)
SELECT feature, n, f_value, CAST(row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature) AS INTEGER) AS place
FROM scores
