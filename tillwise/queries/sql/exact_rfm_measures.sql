-- uses: stream_customer_measures
SELECT customer_id,
       (SELECT max(invoice_at)::DATE + 1 FROM fact_sales_line) - last_purchase_at::DATE
           AS recency_days,
       frequency, monetary_gbp
FROM stream_customer_measures
