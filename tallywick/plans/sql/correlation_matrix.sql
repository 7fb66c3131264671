WITH cells AS (
    SELECT row_no, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS DOUBLE) FROM homes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (price, living_area, bathrooms, bedrooms, lot_size, age, fireplace))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), CAST('NaN' AS DOUBLE)) AS correlation
FROM cells AS a JOIN cells AS b USING (row_no)
GROUP BY column_a, column_b
