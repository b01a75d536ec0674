-- uses: typed_lines
-- The rows with all required fields and a revenue that fits, classified.
-- copy_no is 1 on the row that cleaning keeps.
SELECT *,
       invoice_no LIKE 'C%' AS is_cancelled,
       quantity < 0 AND NOT is_cancelled AS is_return,
       NOT is_cancelled AND quantity != 0 AND unit_price_gbp > 0 AS revenue_eligible,
       quantity * unit_price_gbp::DECIMAL(28, 4) AS face_value,
       TRY_CAST(if(revenue_eligible, face_value, 0) AS DECIMAL(18, 4)) AS line_revenue_gbp,
       row_number() OVER (copies ORDER BY source_row) AS copy_no,
       min(received_at) OVER copies AS first_received_at
FROM typed_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
  AND invoice_at IS NOT NULL AND unit_price_gbp IS NOT NULL AND country IS NOT NULL
  AND line_revenue_gbp IS NOT NULL
WINDOW copies AS (PARTITION BY invoice_no, stock_code, description, quantity, invoice_at,
                               unit_price_gbp, customer_id, country)
