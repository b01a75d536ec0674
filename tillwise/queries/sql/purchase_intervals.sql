-- uses: stored_sales
WITH gaps AS (
    SELECT buyer_id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY buyer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT buyer_id, sale_date FROM stored_sales WHERE buyer_id IS NOT NULL)
), customers AS (
    SELECT buyer_id AS customer_id, count(*) AS purchase_days,
           median(gap::DOUBLE) AS median_gap_days, max(gap)::INTEGER AS longest_gap_days,
           ((SELECT max(invoice_at)::DATE + 1 FROM fact_sales_line) - max(sale_date))::INTEGER
               AS recency_days
    FROM gaps
    GROUP BY buyer_id
)
SELECT *, recency_days > 2 * median_gap_days AS overdue FROM customers
