WITH lines AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price) FROM retail_lines
),
counted AS (
    SELECT *, count(*) - 1 AS extra_copies FROM lines GROUP BY ALL
)
SELECT *,
       concat_ws(
           ',',
           CASE WHEN invoice_no IS NULL THEN 'invoice_no' END,
           CASE WHEN stock_code IS NULL THEN 'stock_code' END,
           CASE WHEN description IS NULL THEN 'description' END,
           CASE WHEN quantity IS NULL THEN 'quantity' END,
           CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
           CASE WHEN unit_price IS NULL THEN 'unit_price' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN country IS NULL THEN 'country' END
       ) AS missing_columns
FROM counted
WHERE extra_copies > 0 OR missing_columns <> ''
