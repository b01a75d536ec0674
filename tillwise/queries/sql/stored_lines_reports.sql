-- uses: monthly_kpis, product_performance, country_performance, customer_rfm, customer_segments
-- uses: summary_figures, column_profile, top_countries_by_lines
SELECT 'monthly_kpis' AS report, month::TEXT AS item, NULL::TEXT AS detail,
       revenue_gbp AS amount_gbp, order_count AS tally
FROM monthly_kpis
UNION ALL SELECT 'product_performance', product_code, description, revenue_gbp, invoice_count
FROM product_performance
UNION ALL SELECT 'country_performance', country, NULL, revenue_gbp, invoice_count
FROM country_performance
UNION ALL SELECT 'customer_rfm', customer_id::TEXT, rfm_score, monetary_gbp, frequency
FROM customer_rfm
UNION ALL SELECT 'customer_segments', segment, NULL, revenue_gbp, customer_count
FROM customer_segments
UNION ALL SELECT 'analysis_summary', 'all', top_country_by_net_revenue,
                 revenue_gbp::DECIMAL(38, 4), dataset_rows_after_cleaning
FROM summary_figures
UNION ALL SELECT 'column_profile', column_name, data_type, NULL, null_count
FROM column_profile
UNION ALL SELECT 'top_countries_by_lines', country, NULL, NULL, line_count
FROM top_countries_by_lines
