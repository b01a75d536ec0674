-- uses: stored_sales
WITH members AS (
    SELECT order_no, product_code, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM stored_sales
    WHERE quantity > 0
    GROUP BY order_no, product_code
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_baskets,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_no) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.order_no = b.order_no AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.baskets, b.baskets
HAVING count(*) >= 10
