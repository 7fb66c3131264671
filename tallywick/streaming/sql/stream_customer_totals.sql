SELECT customer_id, count(*) AS lines, sum(CAST(round(unit_price * 100) AS BIGINT)) / 100 AS total_sales
FROM retail_lines
WHERE customer_id IS NOT NULL AND isfinite(unit_price)
GROUP BY customer_id
