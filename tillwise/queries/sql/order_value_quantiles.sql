-- uses: stream_order_totals
SELECT month, count(*) AS order_count, quantile_cont(amount, 0.5) AS median_gbp,
       quantile_cont(amount, 0.9) AS p90_gbp, quantile_cont(amount, 0.99) AS p99_gbp
FROM (SELECT date_trunc('month', order_date)::DATE AS month, net_revenue_gbp::DOUBLE AS amount
      FROM stream_order_totals)
GROUP BY ROLLUP (month)
HAVING count(*) > 0
