-- uses: typed_lines, valid_lines, clean_lines
SELECT (SELECT count(*) FROM typed_lines) AS raw_rows,
       8::BIGINT AS raw_columns,
       (SELECT count(*) - count(DISTINCT source) FROM typed_lines) AS raw_exact_duplicate_rows,
       (SELECT count(*) - count(description) FROM invoice_lines) AS raw_missing_descriptions,
       (SELECT count(*) - count(customerid) FROM invoice_lines) AS raw_missing_customer_ids,
       (SELECT count(*) FROM typed_lines ANTI JOIN valid_lines USING (source_row))
           AS rows_missing_required_fields_removed,
       (SELECT count(*) FROM valid_lines WHERE quantity = 0) AS zero_quantity_rows,
       (SELECT count(*) FROM valid_lines WHERE unit_price_gbp <= 0)
           AS zero_or_negative_unit_price_rows,
       (SELECT count(*) FROM valid_lines WHERE quantity < 0) AS negative_quantity_rows,
       (SELECT count(*) FROM valid_lines WHERE is_cancelled) AS cancellation_rows,
       count(*) AS clean_rows,
       (SELECT count(*) FROM valid_lines WHERE copy_no > 1) AS clean_exact_duplicate_rows_removed,
       count(*) - count(customer_id) AS clean_missing_customer_ids,
       count(*) - count(description) AS clean_missing_descriptions,
       count(DISTINCT customer_id) AS identified_customers,
       count(DISTINCT stock_code) AS distinct_products,
       count(DISTINCT invoice_no) AS distinct_invoices_including_cancellations,
       min(invoice_at) AS date_min,
       max(invoice_at) AS date_max,
       count(DISTINCT country) AS countries,
       count(*) FILTER (revenue_eligible) AS eligible_revenue_lines,
       count(DISTINCT invoice_no) FILTER (is_cancelled) AS cancelled_invoices,
       count(*) FILTER (is_return) AS non_cancellation_return_lines,
       count(*) FILTER (unit_price_gbp <= 0) AS rows_with_nonpositive_price
FROM clean_lines
