-- uses: stored_sales
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, product_code)::INTEGER
           AS place,
       product_code, sum(amount) AS revenue_gbp, count(DISTINCT order_no) AS invoice_count,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY country), 0) AS country_share
FROM stored_sales
GROUP BY country, product_code
QUALIFY place <= 10
