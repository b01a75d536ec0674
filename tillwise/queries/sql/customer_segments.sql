-- uses: customer_rfm
SELECT segment, count(*) AS customer_count, sum(monetary_gbp) AS revenue_gbp,
       avg(frequency) AS average_frequency
FROM customer_rfm
GROUP BY segment
