-- uses: distinct_lines
WITH RECURSIVE uses AS (
    SELECT stock_code AS code, nullif(description, '') AS name, sum(line_revenue_gbp) AS revenue
    FROM distinct_lines
    WHERE revenue_eligible
    GROUP BY ALL
), reached AS (
    SELECT code, code AS relative FROM uses
    UNION
    SELECT reached.code, namesake.code
    FROM reached JOIN uses AS own ON own.code = relative JOIN uses AS namesake USING (name)
), members AS (
    SELECT code, min(relative) AS family_code, count(*) AS family_size FROM reached GROUP BY code
)
SELECT DISTINCT code AS product_code, family_code, family_size,
       sum(revenue) OVER (PARTITION BY family_code) AS family_revenue_gbp
FROM members JOIN uses USING (code)
