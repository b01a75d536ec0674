WITH nulls AS (
    SELECT 'staged_fact' AS table_name, count(*) - count(COLUMNS(* EXCLUDE customer_id))
    FROM staged_fact
    UNION ALL BY NAME
    SELECT 'staged_dates' AS table_name, count(*) - count(COLUMNS(*)) FROM staged_dates
    UNION ALL BY NAME
    SELECT 'staged_products' AS table_name, count(*) - count(COLUMNS(*)) FROM staged_products
    UNION ALL BY NAME
    SELECT 'staged_customers' AS table_name, count(*) - count(COLUMNS(*)) FROM staged_customers
)
SELECT table_name, 'not_null' AS rule, column_name, violations
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'staged_fact', 'unique', 'sale_line_id', count(sale_line_id) - count(DISTINCT sale_line_id)
FROM staged_fact
UNION ALL
SELECT 'staged_dates', 'unique', 'date_key', count(date_key) - count(DISTINCT date_key)
FROM staged_dates
UNION ALL
SELECT 'staged_dates', 'unique', 'full_date', count(full_date) - count(DISTINCT full_date)
FROM staged_dates
UNION ALL
SELECT 'staged_products', 'unique', 'product_code',
       count(product_code) - count(DISTINCT product_code)
FROM staged_products
UNION ALL
SELECT 'staged_customers', 'unique', 'customer_id', count(customer_id) - count(DISTINCT customer_id)
FROM staged_customers
UNION ALL
SELECT 'staged_dates', 'range', 'quarter', count(*) FROM staged_dates
WHERE quarter NOT BETWEEN 1 AND 4
UNION ALL
SELECT 'staged_dates', 'range', 'month', count(*) FROM staged_dates WHERE month NOT BETWEEN 1 AND 12
UNION ALL
SELECT 'staged_dates', 'range', 'day_of_week', count(*) FROM staged_dates
WHERE day_of_week NOT BETWEEN 1 AND 7
UNION ALL
SELECT 'staged_fact', 'foreign_key', 'date_key', count(date_key)
FROM staged_fact ANTI JOIN staged_dates USING (date_key)
UNION ALL
SELECT 'staged_fact', 'foreign_key', 'product_code', count(product_code)
FROM staged_fact ANTI JOIN staged_products USING (product_code)
UNION ALL
SELECT 'staged_fact', 'foreign_key', 'customer_id', count(customer_id)
FROM staged_fact ANTI JOIN staged_customers USING (customer_id)
