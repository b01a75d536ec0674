-- uses: stored_sales
SELECT sale_month AS month, country, product_code, sum(amount) AS revenue_gbp,
       sum(quantity)::BIGINT AS quantity_net, count(DISTINCT order_no) AS invoice_count
FROM stored_sales
GROUP BY CUBE (sale_month, country, product_code)
HAVING count(*) > 0
