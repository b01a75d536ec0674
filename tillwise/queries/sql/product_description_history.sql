-- uses: distinct_lines
WITH days AS (
    SELECT stock_code AS product_code, invoice_at::DATE AS day, description
    FROM distinct_lines
    WHERE revenue_eligible AND description != ''
    GROUP BY product_code, day, description
    QUALIFY row_number() OVER (PARTITION BY product_code, day
                               ORDER BY count(*) DESC, description) = 1
), changes AS (
    SELECT * FROM days
    QUALIFY description IS DISTINCT FROM
            lag(description) OVER (PARTITION BY product_code ORDER BY day)
)
SELECT product_code, row_number() OVER versions::INTEGER AS version_no, description,
       day AS valid_from, lead(day) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY product_code ORDER BY day)
