WITH listing (column_name, position, data_type) AS (
    VALUES
        ('row_no', 1, 'bigint'),
        ('daily_time_on_site', 2, 'double'),
        ('age', 3, 'bigint'),
        ('area_income', 4, 'double'),
        ('daily_internet_usage', 5, 'double'),
        ('ad_topic_line', 6, 'string'),
        ('city', 7, 'string'),
        ('male', 8, 'int'),
        ('country', 9, 'string'),
        ('visit_time', 10, 'string'),
        ('clicked_on_ad', 11, 'int')
),
cells AS (
    UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ad_visits) ON COLUMNS(*) INTO NAME column_name VALUE cell
),
counts AS (
    SELECT column_name, cell, count(*) AS frequency
    FROM cells JOIN listing USING (column_name)
    WHERE NOT (data_type = 'double' AND cell IN ('nan', '-nan'))
    GROUP BY column_name, cell
),
totals AS (
    SELECT column_name, position, data_type, (SELECT count(*) FROM ad_visits) AS total_rows,
           CAST(coalesce(sum(frequency), 0) AS BIGINT) AS present, count(cell) AS distinct_values,
           coalesce(max(frequency), 0) AS mode_count, first(cell ORDER BY frequency DESC, cell) AS commonest
    FROM listing LEFT JOIN counts USING (column_name)
    GROUP BY column_name, position, data_type
)
SELECT column_name, position, data_type, total_rows, total_rows - present AS missing, present, distinct_values,
       mode_count, CASE WHEN data_type = 'string' THEN commonest END AS mode_text
FROM totals
