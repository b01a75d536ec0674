SELECT c.sale_line_id AS cancel_line_id, c.customer_id, c.product_code,
       p.sale_line_id AS purchase_line_id,
       date_sub('second', p.invoice_at, c.invoice_at) AS seconds_between,
       p.unit_price_gbp = c.unit_price_gbp AND p.quantity::BIGINT + c.quantity = 0 AS full_reversal
FROM (SELECT * FROM fact_sales_line WHERE is_cancelled) AS c
LEFT JOIN (SELECT * FROM fact_sales_line
           WHERE revenue_eligible AND quantity > 0 AND NOT is_cancelled) AS p
  ON p.customer_id = c.customer_id AND p.product_code = c.product_code
 AND p.invoice_at <= c.invoice_at
QUALIFY row_number() OVER (PARTITION BY c.sale_line_id
                           ORDER BY p.invoice_at DESC, p.sale_line_id DESC) = 1
