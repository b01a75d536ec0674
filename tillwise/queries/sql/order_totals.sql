-- uses: distinct_lines
SELECT invoice_no,
       min(invoice_at) FILTER (quantity > 0) AS order_date,
       first(customer_id ORDER BY source_row) FILTER (quantity > 0 AND customer_id IS NOT NULL)
           AS customer_id,
       sum(line_revenue_gbp) AS net_revenue_gbp
FROM distinct_lines
WHERE revenue_eligible
GROUP BY invoice_no
HAVING max(quantity) > 0
