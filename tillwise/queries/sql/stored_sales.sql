-- The warehouse's sales. order_no and buyer_id are filled on purchases only.
SELECT *, line_revenue_gbp AS amount,
       invoice_at::DATE AS sale_date,
       date_trunc('month', invoice_at)::DATE AS sale_month,
       if(quantity > 0, invoice_no, NULL) AS order_no,
       if(quantity > 0, customer_id, NULL) AS buyer_id
FROM fact_sales_line
WHERE revenue_eligible
