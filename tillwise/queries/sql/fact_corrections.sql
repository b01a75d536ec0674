WITH rederived AS (
    SELECT *, regexp_matches(invoice_no, '^[Cc]') AS cancelled,
           NOT cancelled AND quantity < 0 AS returned,
           NOT cancelled AND quantity != 0 AND unit_price_gbp > 0 AS eligible,
           if(eligible, quantity * unit_price_gbp::DECIMAL(28, 4), 0) AS revenue
    FROM fact_sales_line
)
SELECT sale_line_id, invoice_no, product_code, customer_id, date_key, invoice_at, country, quantity,
       unit_price_gbp, revenue::DECIMAL(18, 4) AS line_revenue_gbp,
       cancelled AS is_cancelled, returned AS is_return, eligible AS revenue_eligible,
       concat_ws(',', if(r.is_cancelled != cancelled, 'is_cancelled', NULL),
                 if(r.is_return != returned, 'is_return', NULL),
                 if(r.revenue_eligible != eligible, 'revenue_eligible', NULL),
                 if(r.line_revenue_gbp != revenue, 'line_revenue_gbp', NULL)) AS wrong_columns,
       revenue - if(r.revenue_eligible, r.line_revenue_gbp, 0) AS revenue_effect_gbp
FROM rederived AS r
WHERE wrong_columns != ''
