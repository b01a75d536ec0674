-- uses: customer_revenue
SELECT revenue_gbp - (revenue_gbp % 250 + 250) % 250 AS bin_start_gbp,
       count(*) AS customers, sum(revenue_gbp) AS revenue_gbp,
       sum(count(*)) OVER (ORDER BY bin_start_gbp) / sum(count(*)) OVER ()
           AS cumulative_customer_share
FROM customer_revenue
GROUP BY bin_start_gbp
