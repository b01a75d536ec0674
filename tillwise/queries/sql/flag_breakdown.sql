-- uses: distinct_lines
SELECT is_cancelled, is_return, revenue_eligible, count(*) AS line_count
FROM distinct_lines
GROUP BY ALL
