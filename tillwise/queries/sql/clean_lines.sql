-- uses: distinct_lines, build_dim_product
SELECT l.* REPLACE (coalesce(description, product_description) AS description)
FROM distinct_lines AS l JOIN build_dim_product ON product_code = stock_code
