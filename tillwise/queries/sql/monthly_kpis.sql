-- uses: distinct_lines, order_totals
WITH months AS (
    SELECT date_trunc('month', invoice_at)::DATE AS month,
           sum(line_revenue_gbp) AS revenue_gbp, count(*) AS line_count
    FROM distinct_lines
    WHERE revenue_eligible
    GROUP BY ALL
), begun AS (
    SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders
    FROM order_totals
    GROUP BY ALL
)
SELECT months.*, coalesce(orders, 0) AS order_count, revenue_gbp / orders AS average_order_value_gbp
FROM months LEFT JOIN begun USING (month)
