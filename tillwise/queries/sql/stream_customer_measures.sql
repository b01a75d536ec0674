SELECT customer_id, min(invoice_at) AS first_purchase_at, max(invoice_at) AS last_purchase_at,
       count(DISTINCT invoice_no) AS frequency,
       sum(quantity * unit_price_gbp::DECIMAL(28, 4)) AS monetary_gbp,
       if(frequency = 1, 'One-time', 'Repeat') AS customer_type
FROM fact_sales_line
WHERE customer_id IS NOT NULL AND NOT is_cancelled AND quantity > 0 AND unit_price_gbp > 0
GROUP BY customer_id
