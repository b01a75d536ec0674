-- uses: stored_sales
WITH curve AS (
    SELECT product_code, sum(amount) AS revenue_gbp, row_number() OVER best AS place,
           sum(sum(amount)) OVER best AS reached, sum(sum(amount)) OVER () AS whole
    FROM stored_sales
    GROUP BY product_code
    HAVING sum(amount) > 0
    WINDOW best AS (ORDER BY sum(amount) DESC, product_code)
)
SELECT product_code, revenue_gbp, place, reached / whole AS cumulative_share,
       CASE WHEN reached - revenue_gbp < 0.80 * whole THEN 'A'
            WHEN reached - revenue_gbp < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM curve
