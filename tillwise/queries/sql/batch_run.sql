-- uses: clean_lines, star_schema_build, build_dim_date, build_dim_product, build_dim_customer
-- uses: monthly_kpis, product_performance, country_performance, customer_rfm, customer_segments
SELECT 'clean_transactions' AS table_name, count(*) AS row_count, sum(line_revenue_gbp) AS total_gbp
FROM clean_lines
UNION ALL SELECT 'fact_sales_line', count(*), sum(line_revenue_gbp) FROM star_schema_build
UNION ALL SELECT 'dim_date', count(*), NULL FROM build_dim_date
UNION ALL SELECT 'dim_product', count(*), NULL FROM build_dim_product
UNION ALL SELECT 'dim_customer', count(*), NULL FROM build_dim_customer
UNION ALL SELECT 'monthly_kpis', count(*), sum(revenue_gbp) FROM monthly_kpis
UNION ALL SELECT 'product_performance', count(*), sum(revenue_gbp) FROM product_performance
UNION ALL SELECT 'country_performance', count(*), sum(revenue_gbp) FROM country_performance
UNION ALL SELECT 'customer_rfm', count(*), sum(monetary_gbp) FROM customer_rfm
UNION ALL SELECT 'customer_segments', count(*), sum(revenue_gbp) FROM customer_segments
