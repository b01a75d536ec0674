-- uses: typed_lines
WITH fields AS (
    SELECT source_row, received_at,
           unnest(range(6)) AS position,
           unnest(['invoice_no', 'stock_code', 'quantity', 'invoice_at', 'unit_price_gbp',
                   'country']) AS name,
           unnest([source.invoiceno, source.stockcode, source.quantity, source.invoicedate,
                   source.unitprice, source.country]) AS written,
           unnest([invoice_no, stock_code, quantity::TEXT, invoice_at::TEXT, unit_price_gbp::TEXT,
                   country]) AS understood
    FROM typed_lines
)
SELECT source_row, received_at,
       coalesce(string_agg(name, ',' ORDER BY position) FILTER (written IS NULL), '')
           AS missing_fields,
       coalesce(string_agg(name, ',' ORDER BY position) FILTER (written IS NOT NULL), '')
           AS unreadable_fields
FROM fields
WHERE understood IS NULL
GROUP BY ALL
