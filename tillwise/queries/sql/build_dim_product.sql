-- uses: distinct_lines
SELECT stock_code AS product_code,
       coalesce(description, 'Unknown description') AS product_description
FROM distinct_lines
GROUP BY stock_code, description
QUALIFY row_number() OVER (PARTITION BY stock_code
                           ORDER BY count(description) DESC, description) = 1
