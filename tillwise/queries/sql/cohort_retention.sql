-- uses: stored_sales
WITH purchases AS (
    SELECT buyer_id, sale_month, amount,
           min(sale_month) OVER (PARTITION BY buyer_id) AS cohort_month
    FROM stored_sales
    WHERE buyer_id IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month,
                                               (SELECT max(sale_month) FROM purchases)))) AS age
    FROM purchases
    GROUP BY cohort_month
)
SELECT grid.cohort_month, age::INTEGER AS months_since, cohort_size,
       count(DISTINCT buyer_id) AS active_customers,
       count(DISTINCT buyer_id) / cohort_size AS retention_rate,
       coalesce(sum(amount), 0) AS revenue_gbp
FROM grid LEFT JOIN purchases AS p
  ON p.cohort_month = grid.cohort_month AND date_diff('month', p.cohort_month, sale_month) = age
GROUP BY grid.cohort_month, age, cohort_size
