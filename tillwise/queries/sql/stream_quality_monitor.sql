-- uses: valid_lines
SELECT raw.received_at::DATE AS received_date, count(*) AS raw_rows,
       count(*) - count(raw.description) AS missing_descriptions,
       count(*) - count(raw.customerid) AS missing_customer_ids,
       count(*) - count(invoice_no) AS rejected_rows,
       count(*) FILTER (is_cancelled) AS cancellation_rows,
       count(*) FILTER (unit_price_gbp <= 0) AS nonpositive_price_rows,
       100 * rejected_rows > raw_rows AS alert
FROM invoice_lines AS raw LEFT JOIN valid_lines USING (source_row)
GROUP BY received_date
