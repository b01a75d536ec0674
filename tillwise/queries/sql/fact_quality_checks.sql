WITH facts AS (
    SELECT 'stored' AS star, *,
           product_code IN (SELECT product_code FROM dim_product) AS has_product,
           date_key IN (SELECT date_key FROM dim_date) AS has_date
    FROM fact_sales_line
    UNION ALL BY NAME
    SELECT 'staged' AS star, *,
           product_code IN (SELECT product_code FROM staged_products) AS has_product,
           date_key IN (SELECT date_key FROM staged_dates) AS has_date
    FROM staged_fact
), counts AS (
    SELECT stars.star,
           count(facts.star) AS fact_rows,
           count(facts.star) - count(invoice_no || product_code) AS null_invoice_or_product,
           count(*) FILTER (revenue_eligible
                            = (is_cancelled OR quantity = 0 OR unit_price_gbp <= 0))
               AS revenue_flag_mismatch,
           count(*) FILTER (line_revenue_gbp
                            != if(revenue_eligible, quantity * unit_price_gbp::DECIMAL(28, 4), 0))
               AS line_revenue_mismatch,
           count(*) FILTER (is_cancelled != regexp_matches(invoice_no, '^[Cc]'))
               AS cancellation_flag_mismatch,
           count(*) FILTER (is_return = (quantity >= 0 OR is_cancelled)) AS return_flag_mismatch,
           count(facts.star) FILTER (has_product IS NOT TRUE) AS orphan_product_dimension,
           count(facts.star) FILTER (has_date IS NOT TRUE) AS orphan_date_dimension
    FROM (VALUES ('stored'), ('staged')) AS stars (star) LEFT JOIN facts ON facts.star = stars.star
    GROUP BY stars.star
)
UNPIVOT counts ON COLUMNS(* EXCLUDE star) INTO NAME check_name VALUE issue_count
