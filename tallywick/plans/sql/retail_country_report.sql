WITH kept AS (
    SELECT DISTINCT * FROM retail_lines WHERE COLUMNS(*) IS NOT NULL AND isfinite(unit_price)
),
pairs AS (
    SELECT country, customer_id, count(*) AS bought, sum(CAST(round(unit_price * 100) AS BIGINT)) AS cents
    FROM kept
    GROUP BY country, customer_id
)
SELECT country, CAST(sum(bought) AS BIGINT) AS lines, sum(cents) / 100 AS total_sales,
       first(customer_id ORDER BY cents DESC, customer_id) AS top_spender, max(cents) / 100 AS top_spend,
       first(customer_id ORDER BY bought DESC, customer_id) AS top_buyer, max(bought) AS top_lines,
       row_number() OVER (ORDER BY sum(cents) DESC, country) = 1 AS is_highest,
       row_number() OVER (ORDER BY sum(cents), country) = 1 AS is_lowest
FROM pairs
GROUP BY country
