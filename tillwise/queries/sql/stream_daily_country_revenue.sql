-- uses: valid_lines
SELECT invoice_at::DATE AS sale_date, country,
       count(*) FILTER (NOT late) AS line_count, sum(if(late, 0, line_revenue_gbp)) AS revenue_gbp,
       count(*) FILTER (late) AS late_lines, sum(if(late, line_revenue_gbp, 0)) AS late_revenue_gbp
FROM (SELECT *, first_received_at > invoice_at + INTERVAL 48 HOUR AS late FROM valid_lines)
WHERE copy_no = 1 AND revenue_eligible
GROUP BY ALL
