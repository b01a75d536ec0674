-- uses: stored_sales
WITH known AS (
    SELECT product_code, product_description, sum(amount) AS revenue_gbp,
           sum(quantity)::BIGINT AS net_quantity, count(DISTINCT order_no) AS invoice_count
    FROM stored_sales JOIN dim_product USING (product_code)
    GROUP BY ALL
)
SELECT *, revenue_gbp / (SELECT nullif(sum(revenue_gbp), 0) FROM known) AS revenue_share
FROM (SELECT *, (SELECT 1 + count(DISTINCT better.revenue_gbp)::INTEGER FROM known AS better
                 WHERE better.revenue_gbp > known.revenue_gbp) AS revenue_rank
      FROM known)
WHERE revenue_rank <= 20
