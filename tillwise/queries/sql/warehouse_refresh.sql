WITH days AS (
    SELECT 1 AS attempt, * FROM dim_date UNION ALL BY NAME SELECT 2 AS attempt, * FROM staged_dates
), products AS (
    SELECT 1 AS attempt, * FROM dim_product UNION ALL SELECT 2, * FROM staged_products
), customers AS (
    SELECT 1 AS attempt, * FROM dim_customer UNION ALL SELECT 2, * FROM staged_customers
), lines AS (
    SELECT 1 AS attempt, * FROM fact_sales_line UNION ALL SELECT 2, * FROM staged_fact
), offered AS (
    SELECT attempt, 'dim_date' AS table_name, NULL AS revenue,
           date_key + year IS NOT NULL AND full_date IS NOT NULL AND is_weekend IS NOT NULL
           AND month_name != '' AND day_name != '' AND quarter BETWEEN 1 AND 4
           AND month BETWEEN 1 AND 12 AND day_of_week BETWEEN 1 AND 7
           AND count(*) OVER (PARTITION BY attempt, date_key) = 1
           AND count(*) OVER (PARTITION BY attempt, full_date) = 1 AS sound
    FROM days
    UNION ALL
    SELECT attempt, 'dim_product', NULL,
           product_code != '' AND product_description != ''
           AND count(*) OVER (PARTITION BY attempt, product_code) = 1
    FROM products
    UNION ALL
    SELECT attempt, 'dim_customer', NULL,
           count(customer_id) OVER (PARTITION BY attempt, customer_id) = 1
    FROM customers
    UNION ALL
    SELECT attempt, 'fact_sales_line', line_revenue_gbp,
           invoice_no != '' AND country != '' AND invoice_at IS NOT NULL AND quantity IS NOT NULL
           AND unit_price_gbp IS NOT NULL AND line_revenue_gbp IS NOT NULL
           AND is_cancelled IS NOT NULL AND is_return IS NOT NULL AND revenue_eligible IS NOT NULL
           AND count(sale_line_id) OVER (PARTITION BY attempt, sale_line_id) = 1
           AND date_key IN (SELECT date_key FROM days WHERE attempt = lines.attempt)
           AND product_code IN (SELECT product_code FROM products WHERE attempt = lines.attempt)
           AND (customer_id IS NULL
                OR customer_id IN (SELECT customer_id FROM customers WHERE attempt = lines.attempt))
    FROM lines
), attempts AS (
    SELECT attempt, table_name, count(offered.attempt) AS offered_rows, sum(revenue) AS revenue,
           bool_and(count(offered.attempt) = count(*) FILTER (sound)) OVER (PARTITION BY attempt)
               AS accepted
    FROM (SELECT unnest([1, 2]) AS attempt, table_name
          FROM unnest(['dim_date', 'dim_product', 'dim_customer', 'fact_sales_line'])
              AS t (table_name))
    LEFT JOIN offered USING (attempt, table_name)
    GROUP BY attempt, table_name
)
SELECT this.attempt, this.table_name, this.offered_rows, this.accepted,
       coalesce(good.offered_rows, 0) AS stored_rows, good.revenue AS stored_revenue_gbp
FROM attempts AS this ASOF LEFT JOIN (FROM attempts WHERE accepted) AS good
  ON this.table_name = good.table_name AND this.attempt >= good.attempt
