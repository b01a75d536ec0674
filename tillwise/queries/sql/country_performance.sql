-- uses: distinct_lines
SELECT country,
       sum(line_revenue_gbp) AS revenue_gbp,
       count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoice_count,
       count(DISTINCT customer_id) FILTER (quantity > 0) AS customer_count
FROM distinct_lines
WHERE revenue_eligible
GROUP BY ALL
