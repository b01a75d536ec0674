-- uses: stored_sales
WITH periods AS (
    SELECT year, month, min(full_date) AS month_start, sum(amount) AS revenue_gbp,
           count(DISTINCT order_no) AS order_count
    FROM stored_sales JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT this.*, before.revenue_gbp AS prior_month_revenue_gbp,
       this.revenue_gbp - before.revenue_gbp AS revenue_change_gbp,
       revenue_change_gbp / nullif(before.revenue_gbp, 0) AS revenue_change_rate
FROM periods AS this ASOF LEFT JOIN periods AS before ON this.month_start > before.month_start
