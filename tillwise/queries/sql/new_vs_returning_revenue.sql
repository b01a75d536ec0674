-- uses: stored_sales
WITH purchases AS (
    SELECT *, CASE WHEN buyer_id IS NULL THEN 'Anonymous'
                   WHEN sale_month = min(sale_month) OVER (PARTITION BY buyer_id) THEN 'New'
                   ELSE 'Returning' END AS buyer_type
    FROM stored_sales
    WHERE quantity > 0
)
SELECT sale_month AS month, buyer_type, count(DISTINCT buyer_id) AS customers,
       count(DISTINCT order_no) AS order_count, sum(amount) AS revenue_gbp,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY sale_month), 0) AS revenue_share
FROM purchases
GROUP BY sale_month, buyer_type
