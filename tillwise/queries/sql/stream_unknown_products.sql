-- uses: valid_lines
SELECT stock_code, count(*) AS row_count, min(received_at) AS first_received_at,
       last(description ORDER BY invoice_at, source_row) FILTER (description != '')
           AS latest_description
FROM valid_lines ANTI JOIN dim_product ON product_code = stock_code
GROUP BY stock_code
