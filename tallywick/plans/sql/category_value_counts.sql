SELECT column_name, value, count(*) AS frequency,
       CASE WHEN value IS NOT NULL THEN
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, count(*) DESC, value) AS INTEGER)
       END AS place
FROM census UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        workclass, education, marital_status, occupation, relationship, race, sex, native_country, income
    )
)
GROUP BY column_name, value
