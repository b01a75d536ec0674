-- uses: customer_revenue
SELECT if(invoice_count = 1, 'One-time', 'Repeat') AS customer_type,
       count(*) AS customers, sum(revenue_gbp) AS positive_sales_gbp,
       count(*) / (SELECT count(*) FROM customer_revenue) AS customer_share
FROM customer_revenue
GROUP BY 1
