-- uses: distinct_lines
WITH padded AS (
    SELECT stock_code AS repaired_code, list(DISTINCT upper(description)) AS names,
           list(DISTINCT unit_price_gbp) AS prices
    FROM distinct_lines
    WHERE revenue_eligible AND regexp_full_match(stock_code, '0\d*')
    GROUP BY stock_code
), evidence AS (
    SELECT stock_code, repaired_code,
           count(*) FILTER (if(description != '', upper(description) IN names,
                               unit_price_gbp IN prices)) AS matching_lines,
           count(*) AS line_count, sum(line_revenue_gbp) AS revenue_gbp
    FROM distinct_lines JOIN padded ON stock_code = ltrim(repaired_code, '0')
    GROUP BY stock_code, repaired_code
)
SELECT *
FROM evidence
WHERE 2 * matching_lines > line_count
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY matching_lines DESC, repaired_code) = 1
