SELECT f.*, product_description, d.* EXCLUDE date_key, c.customer_id IS NOT NULL AS known_customer
FROM fact_sales_line AS f
LEFT JOIN dim_product AS p ON p.product_code = f.product_code
LEFT JOIN dim_date AS d ON d.date_key = f.date_key
LEFT JOIN dim_customer AS c ON c.customer_id = f.customer_id
