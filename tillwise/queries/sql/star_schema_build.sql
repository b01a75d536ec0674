-- uses: distinct_lines
SELECT row_number() OVER (ORDER BY source_row) AS sale_line_id,
       invoice_no, stock_code AS product_code, customer_id,
       strftime(invoice_at, '%Y%m%d')::BIGINT AS date_key,
       invoice_at, country, quantity, unit_price_gbp, line_revenue_gbp,
       is_cancelled, is_return, revenue_eligible
FROM distinct_lines
