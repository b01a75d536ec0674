-- uses: staged_fact_merge
WITH versions AS (
    SELECT *, true AS is_after FROM staged_fact_merge
    UNION ALL BY NAME
    SELECT stored.*, merge_action, false AS is_after
    FROM fact_sales_line AS stored JOIN staged_fact_merge USING (sale_line_id)
)
SELECT date_trunc('month', invoice_at)::DATE AS month,
       count(DISTINCT sale_line_id) FILTER (merge_action != 'unchanged') AS changed_lines,
       sum(if(revenue_eligible AND NOT is_after, line_revenue_gbp, 0)) AS revenue_before_gbp,
       sum(if(revenue_eligible AND is_after, line_revenue_gbp, 0)) AS revenue_after_gbp,
       count(DISTINCT invoice_no) FILTER (revenue_eligible AND quantity > 0 AND NOT is_after)
           AS orders_before,
       count(DISTINCT invoice_no) FILTER (revenue_eligible AND quantity > 0 AND is_after)
           AS orders_after
FROM versions
GROUP BY month
HAVING changed_lines > 0
