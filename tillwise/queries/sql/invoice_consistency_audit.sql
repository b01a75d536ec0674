-- uses: distinct_lines
SELECT invoice_no, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers,
       count(*) - count(customer_id) AS anonymous_lines,
       count(DISTINCT country) AS countries,
       count(DISTINCT invoice_at::DATE) AS invoice_days,
       count(DISTINCT date_trunc('month', invoice_at)) AS invoice_months
FROM distinct_lines
GROUP BY invoice_no
HAVING greatest(customers + sign(anonymous_lines), countries, invoice_days) > 1
