-- uses: stored_sales
SELECT invoice_no, min(invoice_at) FILTER (quantity > 0) AS order_date,
       first(buyer_id ORDER BY sale_line_id) FILTER (buyer_id IS NOT NULL) AS customer_id,
       count(*) AS line_count, sum(amount) AS net_revenue_gbp
FROM stored_sales
GROUP BY invoice_no
HAVING count(order_no) > 0
