WITH kept AS (
    SELECT DISTINCT * FROM retail_lines WHERE COLUMNS(*) IS NOT NULL AND isfinite(unit_price)
),
pairs AS (
    SELECT country, customer_id, count(*) AS bought, sum(CAST(round(unit_price * 100) AS BIGINT)) AS cents
    FROM kept
    GROUP BY country, customer_id
),
scopes AS (
    SELECT 'customer_country' AS scope, customer_id, country, cents FROM pairs
    UNION ALL
    SELECT 'customer', customer_id, NULL, sum(cents) FROM pairs GROUP BY customer_id
)
SELECT scope,
       CAST(row_number() OVER (PARTITION BY scope ORDER BY cents DESC, customer_id, country) AS INTEGER) AS place,
       customer_id, country, cents / 100 AS total_sales
FROM scopes
QUALIFY place <= 15
