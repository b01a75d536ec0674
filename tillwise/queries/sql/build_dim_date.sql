-- uses: distinct_lines
SELECT DISTINCT invoice_at::DATE AS full_date,
       strftime(invoice_at, '%Y%m%d')::BIGINT AS date_key,
       year(invoice_at)::INTEGER AS year,
       quarter(invoice_at)::INTEGER AS quarter,
       month(invoice_at)::INTEGER AS month,
       monthname(invoice_at) AS month_name,
       isodow(invoice_at)::INTEGER AS day_of_week,
       dayname(invoice_at) AS day_name,
       isodow(invoice_at) > 5 AS is_weekend
FROM distinct_lines
