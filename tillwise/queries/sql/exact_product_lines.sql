-- uses: stored_sales
SELECT product_code, count(*) AS purchase_lines FROM stored_sales WHERE quantity > 0 GROUP BY ALL
