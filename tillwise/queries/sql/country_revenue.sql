-- uses: stored_sales
SELECT country, sum(amount) AS revenue_gbp, count(DISTINCT order_no) AS order_count,
       count(DISTINCT buyer_id) AS identified_purchasing_customers
FROM stored_sales
GROUP BY ALL
