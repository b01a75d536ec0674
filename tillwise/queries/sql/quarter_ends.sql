SELECT DISTINCT (date_trunc('quarter', invoice_at) + INTERVAL 3 MONTH)::DATE AS snapshot_date
FROM fact_sales_line
