SELECT p.sale_line_id AS purchase_line_id, c.sale_line_id AS cancel_line_id,
       customer_id, product_code,
       date_sub('second', p.invoice_at, c.invoice_at) AS seconds_between,
       p.line_revenue_gbp AS purchase_revenue_gbp
FROM fact_sales_line AS p JOIN fact_sales_line AS c USING (customer_id, product_code)
WHERE p.revenue_eligible AND NOT p.is_cancelled AND p.quantity > 0 AND c.is_cancelled
  AND c.invoice_at BETWEEN p.invoice_at AND p.invoice_at + INTERVAL 1 HOUR
