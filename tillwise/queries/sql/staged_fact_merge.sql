WITH fit AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM staged_fact WHERE COLUMNS(* EXCLUDE customer_id) IS NOT NULL)
    WHERE date_key IN (SELECT date_key FROM dim_date UNION SELECT date_key FROM staged_dates)
      AND product_code IN (SELECT product_code FROM dim_product
                           UNION SELECT product_code FROM staged_products)
      AND (customer_id IS NULL OR customer_id IN (FROM dim_customer UNION FROM staged_customers))
    QUALIFY count(*) OVER (PARTITION BY sale_line_id) = 1
), changed AS (
    FROM fit EXCEPT FROM fact_sales_line
)
SELECT *, 'unchanged' AS merge_action FROM fact_sales_line ANTI JOIN changed USING (sale_line_id)
UNION ALL
SELECT *, if(sale_line_id IN (SELECT sale_line_id FROM fact_sales_line), 'updated', 'inserted')
FROM changed
