WITH last_prices AS (
    SELECT customer_id, stock_code, unit_price
    FROM retail_lines
    WHERE customer_id IS NOT NULL AND isfinite(unit_price)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, stock_code ORDER BY invoice_date DESC, invoice_no DESC, unit_price DESC
    ) = 1
)
SELECT customer_id, CAST(count(*) AS INTEGER) AS entries,
       coalesce(list(stock_code ORDER BY stock_code) FILTER (unit_price > 10), []) AS codes_above,
       list(stock_code ORDER BY unit_price DESC, stock_code)[1:2] AS top_codes,
       list(unit_price ORDER BY unit_price DESC, stock_code)[1:2] AS top_prices
FROM last_prices
GROUP BY customer_id
