-- uses: stored_sales
SELECT year, quarter, country,
       sum(amount) AS net_revenue_gbp,
       count(DISTINCT order_no) AS positive_quantity_orders,
       count(DISTINCT buyer_id) AS identified_purchasing_customers,
       net_revenue_gbp / nullif(positive_quantity_orders, 0) AS average_order_value_gbp
FROM stored_sales JOIN dim_date USING (date_key)
GROUP BY CUBE (year, quarter, country)
HAVING count(*) > 0
