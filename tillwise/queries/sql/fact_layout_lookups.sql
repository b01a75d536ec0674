WITH probe AS (
    SELECT * FROM fact_sales_line WHERE customer_id IS NOT NULL ORDER BY sale_line_id DESC LIMIT 1
), lines AS (
    SELECT sale_line_id, invoice_no, product_code, customer_id, country, invoice_at,
           line_revenue_gbp
    FROM fact_sales_line
), same_month AS (
    SELECT * FROM lines
    WHERE date_trunc('month', invoice_at) = (SELECT date_trunc('month', invoice_at) FROM probe)
)
SELECT 'invoice' AS lookup, * FROM lines SEMI JOIN probe USING (invoice_no)
UNION ALL SELECT 'customer', * FROM same_month SEMI JOIN probe USING (customer_id)
UNION ALL SELECT 'product', * FROM same_month SEMI JOIN probe USING (product_code)
UNION ALL SELECT 'country', * FROM same_month SEMI JOIN probe USING (country)
