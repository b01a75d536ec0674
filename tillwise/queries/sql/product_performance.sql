-- uses: clean_lines
SELECT stock_code AS product_code, description,
       sum(line_revenue_gbp) AS revenue_gbp,
       sum(quantity)::BIGINT AS quantity_net,
       count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoice_count
FROM clean_lines
WHERE revenue_eligible
GROUP BY ALL
