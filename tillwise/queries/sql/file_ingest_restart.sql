-- uses: file_header_check, delivered_lines, delivered_raw_lines as invoice_lines, valid_lines
WITH files AS (
    SELECT file_name, count(*) AS deliveries,
           max(delivery_id) FILTER (is_current) AS loaded_delivery_id
    FROM file_header_check
    GROUP BY file_name
), lines AS (
    SELECT file_name, well_formed, v.invoice_no IS NOT NULL AS loaded, line_revenue_gbp
    FROM delivered_lines LEFT JOIN valid_lines AS v USING (source_row)
    QUALIFY NOT loaded OR 1 = row_number() OVER (
        PARTITION BY file_name, invoice_no, stock_code, v.description, v.quantity, invoice_at,
                     unit_price_gbp, customer_id, v.country)
)
SELECT file_name, deliveries, loaded_delivery_id,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed AND NOT loaded) AS rejected_lines,
       count(*) FILTER (loaded) AS loaded_lines,
       coalesce(sum(line_revenue_gbp), 0) AS revenue_gbp
FROM files LEFT JOIN lines USING (file_name)
GROUP BY ALL
