-- uses: distinct_lines, order_totals, customer_rfm, top_countries, top_products, monthly_kpis
-- The business summary without its two prose definitions.
WITH parts AS (
    SELECT (SELECT sum(line_revenue_gbp) FROM distinct_lines) AS revenue,
           (SELECT list(net_revenue_gbp ORDER BY net_revenue_gbp) FROM order_totals) AS orders,
           (SELECT c FROM top_countries AS c WHERE place = 1) AS land,
           (SELECT p FROM top_products AS p WHERE place = 1) AS item,
           (SELECT m FROM monthly_kpis AS m ORDER BY revenue_gbp DESC, month LIMIT 1) AS best,
           (SELECT m FROM monthly_kpis AS m ORDER BY revenue_gbp, month LIMIT 1) AS worst
)
SELECT (SELECT count(*) FROM distinct_lines) AS dataset_rows_after_cleaning,
       round(revenue, 2) AS revenue_gbp,
       coalesce(len(orders), 0) AS orders_with_positive_quantity,
       (SELECT count(*) FROM customer_rfm) AS identified_purchasing_customers,
       (revenue / len(orders))::DECIMAL(38, 2) AS average_order_value_gbp,
       round((orders[(len(orders) + 1) // 2] + orders[len(orders) // 2 + 1]) * 0.5, 2)
           AS median_order_net_revenue_gbp,
       (SELECT count(*) FROM customer_rfm WHERE frequency > 1)
           AS repeat_customers_2_or_more_positive_invoices,
       (SELECT avg((frequency > 1)::INTEGER) FROM customer_rfm)::DECIMAL(38, 4)
           AS repeat_customer_share,
       land.country AS top_country_by_net_revenue,
       round(land.revenue_gbp, 2) AS top_country_revenue_gbp,
       land.revenue_share::DECIMAL(38, 4) AS top_country_revenue_share,
       item.product_code AS top_stock_code_by_net_revenue,
       item.description AS top_stock_code_description,
       round(item.revenue_gbp, 2) AS top_stock_code_revenue_gbp,
       best.month AS highest_revenue_month,
       round(best.revenue_gbp, 2) AS highest_month_revenue_gbp,
       worst.month AS lowest_revenue_month,
       round(worst.revenue_gbp, 2) AS lowest_month_revenue_gbp,
       (SELECT min(invoice_at)::DATE FROM distinct_lines) AS date_start,
       (SELECT max(invoice_at)::DATE FROM distinct_lines) AS date_end,
       (SELECT max(snapshot_date) FROM customer_rfm) AS rfm_snapshot_date,
       (SELECT count(DISTINCT segment) FROM customer_rfm) AS rfm_segment_count
FROM parts
