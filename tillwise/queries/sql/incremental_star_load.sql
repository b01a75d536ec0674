-- uses: star_schema_build, build_dim_date, build_dim_product, build_dim_customer
WITH new_lines AS (
    SELECT n.* FROM star_schema_build AS n ANTI JOIN fact_sales_line AS f
      ON n.invoice_no = f.invoice_no AND n.product_code = f.product_code
     AND n.invoice_at = f.invoice_at AND n.quantity = f.quantity
     AND n.unit_price_gbp = f.unit_price_gbp AND n.country = f.country
     AND n.customer_id IS NOT DISTINCT FROM f.customer_id
), growth AS (
    SELECT 'fact_sales_line' AS table_name, count(*) AS added,
           (SELECT count(*) FROM fact_sales_line) AS kept,
           nullif(count(*) + (SELECT coalesce(max(sale_line_id), 0) FROM fact_sales_line), 0)
               AS last_line_id,
           (SELECT sum(line_revenue_gbp) FROM (FROM fact_sales_line UNION ALL FROM new_lines))
               AS revenue_gbp
    FROM new_lines
    UNION ALL
    SELECT 'dim_date', count(*), (SELECT count(*) FROM dim_date), NULL, NULL
    FROM build_dim_date ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_product', count(*), (SELECT count(*) FROM dim_product), NULL, NULL
    FROM build_dim_product ANTI JOIN dim_product USING (product_code)
    UNION ALL
    SELECT 'dim_customer', count(*), (SELECT count(*) FROM dim_customer), NULL, NULL
    FROM build_dim_customer ANTI JOIN dim_customer USING (customer_id)
)
SELECT unnest([1, 2]) AS load_no, table_name, unnest([added, 0]) AS rows_added,
       kept + added AS rows_after, last_line_id, revenue_gbp
FROM growth
