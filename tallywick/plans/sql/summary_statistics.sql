WITH cells AS (
    SELECT row_no, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS DOUBLE) FROM homes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (price, living_area, bathrooms, bedrooms, lot_size, age, fireplace))
),
counted AS (
    SELECT *, count(x) OVER (PARTITION BY column_name, x) AS frequency FROM cells
)
SELECT column_name, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance, stddev_samp(x) AS std_dev,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum, max(x) - min(x) AS value_range, first(x ORDER BY frequency DESC, x) AS mode
FROM counted
GROUP BY column_name
