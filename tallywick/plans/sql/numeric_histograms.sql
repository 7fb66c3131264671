WITH cells AS (
    SELECT row_no, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT row_no, CAST(COLUMNS(* EXCLUDE (row_no)) AS DOUBLE) FROM homes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (price, living_area, bathrooms, bedrooms, lot_size, age, fireplace))
),
ranges AS (
    SELECT column_name,
           min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
           max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS high
    FROM cells
    WHERE x IS NOT NULL
    GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(20 * (x - low) / (high - low)), 19) AS bin, count(x) AS frequency
    FROM cells JOIN ranges USING (column_name)
    GROUP BY ALL
),
bins AS (
    SELECT *, CAST(unnest(range(20)) AS INTEGER) AS bin FROM ranges
)
SELECT column_name, bins.bin, low + bins.bin * (high - low) / 20 AS lower_edge,
       low + (bins.bin + 1) * (high - low) / 20 AS upper_edge, coalesce(frequency, 0) AS frequency
FROM bins LEFT JOIN counts USING (column_name, bin)
