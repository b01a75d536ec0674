-- uses: stored_sales
WITH cells AS (
    SELECT sale_month, product_code, sum(amount) AS revenue, sum(quantity) AS units,
           revenue / units AS price
    FROM stored_sales
    WHERE quantity > 0
    GROUP BY sale_month, product_code
), steps AS (
    SELECT sale_month AS month, lag(sale_month) OVER (ORDER BY sale_month) AS prior_month
    FROM cells
    GROUP BY sale_month
    QUALIFY prior_month IS NOT NULL
)
SELECT month, prior_month, sum(new.revenue) - sum(old.revenue) AS revenue_change_gbp,
       coalesce(sum((new.units - old.units) * old.price), 0) AS volume_effect_gbp,
       coalesce(sum((new.price - old.price) * new.units), 0) AS price_effect_gbp,
       coalesce(sum(new.revenue) FILTER (old.units IS NULL), 0) AS appeared_gbp,
       coalesce(-sum(old.revenue) FILTER (new.units IS NULL), 0) AS vanished_gbp
FROM (SELECT * FROM steps JOIN cells ON sale_month = month) AS new
FULL JOIN (SELECT * FROM steps JOIN cells ON sale_month = prior_month) AS old
    USING (month, prior_month, product_code)
GROUP BY ALL
