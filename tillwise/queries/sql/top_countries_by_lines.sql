-- uses: distinct_lines
SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INTEGER AS place,
       country, count(*) AS line_count
FROM distinct_lines
GROUP BY country
QUALIFY place <= 10
