-- uses: stored_sales
SELECT sale_month AS month, country, count(*) AS purchase_lines,
       count(DISTINCT order_no) AS orders, count(DISTINCT buyer_id) AS customers
FROM stored_sales
WHERE quantity > 0
GROUP BY CUBE (sale_month, country)
