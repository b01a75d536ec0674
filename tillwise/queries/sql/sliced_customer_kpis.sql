-- uses: distinct_lines, customer_rfm
WITH members AS (
    SELECT country, segment, count(DISTINCT invoice_no) AS invoices, sum(line_revenue_gbp) AS spend
    FROM distinct_lines JOIN customer_rfm USING (customer_id)
    WHERE revenue_eligible AND quantity > 0
    GROUP BY customer_id, CUBE (country, segment)
)
SELECT country, segment, count(*) AS customers,
       count(*) FILTER (invoices > 1) AS repeat_customers,
       repeat_customers / customers AS repeat_share,
       avg(invoices) AS purchase_frequency, sum(spend) AS monetary_gbp
FROM members
GROUP BY country, segment
