-- uses: star_schema_build as fact_sales_line, build_dim_date as dim_date
-- uses: build_dim_product as dim_product, kpi_overview, monthly_growth, product_ranking
-- uses: repeat_customer_split, country_revenue, top_quartile_customers, fact_quality_checks
SELECT 'kpi_overview' AS report, 'all' AS item, net_revenue_gbp AS amount_gbp,
       positive_quantity_orders AS tally, average_order_value_gbp AS ratio
FROM kpi_overview
UNION ALL SELECT 'monthly_growth', month_start::TEXT, revenue_gbp, order_count, revenue_change_rate
FROM monthly_growth
UNION ALL SELECT 'product_ranking', product_code, revenue_gbp, invoice_count, revenue_share
FROM product_ranking
UNION ALL SELECT 'repeat_customer_split', customer_type, positive_sales_gbp, customers,
                 customer_share
FROM repeat_customer_split
UNION ALL SELECT 'country_revenue', country, revenue_gbp, order_count, NULL
FROM country_revenue
UNION ALL SELECT 'top_quartile_customers', customer_id::TEXT, revenue_gbp, invoice_count, NULL
FROM top_quartile_customers
UNION ALL SELECT 'fact_quality_checks', check_name, NULL, issue_count, NULL
FROM fact_quality_checks
WHERE star = 'stored'
