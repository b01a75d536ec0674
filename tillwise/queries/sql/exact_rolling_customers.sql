-- uses: stored_sales
WITH visits AS (
    SELECT DISTINCT country, sale_date, buyer_id FROM stored_sales WHERE buyer_id IS NOT NULL
)
SELECT d.country, d.sale_date,
       count(DISTINCT buyer_id) FILTER (v.sale_date > d.sale_date - 90) AS customers_90d,
       count(DISTINCT buyer_id) AS customers_to_date
FROM (SELECT DISTINCT country, sale_date FROM visits) AS d
JOIN visits AS v ON v.country = d.country AND v.sale_date <= d.sale_date
GROUP BY ALL
