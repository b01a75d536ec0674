-- uses: stored_sales
SELECT buyer_id AS customer_id, sum(amount) AS revenue_gbp,
       count(DISTINCT order_no) AS invoice_count
FROM stored_sales
WHERE buyer_id IS NOT NULL
GROUP BY buyer_id
