-- uses: distinct_lines
SELECT DISTINCT customer_id FROM distinct_lines WHERE customer_id IS NOT NULL
