-- uses: stored_sales
WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day
    FROM stored_sales
)
SELECT day AS sale_date,
       coalesce(sum(amount) FILTER (s.sale_date = day), 0) AS revenue_gbp,
       coalesce(sum(amount) FILTER (s.sale_date > day - 7), 0) AS revenue_7d_gbp,
       coalesce(sum(amount), 0) AS revenue_28d_gbp,
       count(DISTINCT buyer_id) AS customers_28d
FROM days LEFT JOIN stored_sales AS s ON s.sale_date BETWEEN day - 27 AND day
GROUP BY day
