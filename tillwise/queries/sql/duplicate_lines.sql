-- uses: valid_lines
SELECT min(source_row) AS source_row, invoice_no, stock_code,
       count(*) AS copies,
       count(DISTINCT source) AS raw_spellings,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       sum(line_revenue_gbp) FILTER (copy_no > 1) AS surplus_revenue_gbp
FROM valid_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_at, unit_price_gbp,
         customer_id, country
HAVING count(*) > 1
