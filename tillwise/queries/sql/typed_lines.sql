-- Every raw row with its normalized fields. Numbers are read to 18 decimal places.
WITH stripped AS (
    SELECT source_row,
           regexp_replace(COLUMNS(* EXCLUDE (source_row, received_at)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM invoice_lines
), read AS (
    SELECT source_row, invoiceno, stockcode, invoicedate,
           regexp_replace(COLUMNS(['description', 'country']), '[\t-\r\x85\pZ]+', ' ', 'g'),
           TRY_CAST(regexp_extract(COLUMNS(['quantity', 'unitprice', 'customerid']),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(38, 18))
    FROM stripped
), titled AS (
    SELECT *,
           array_to_string(list_transform(regexp_extract_all(lower(country), '\pL+|\PL+'),
                                          lambda run: upper(run[1]) || run[2:]), '') AS title
    FROM read
)
SELECT source_row,
       upper(t.invoiceno) AS invoice_no,
       nullif(regexp_replace(upper(t.stockcode), '^(\d+)\.0$', '\1'), '') AS stock_code,
       t.description,
       CASE WHEN t.quantity = trunc(t.quantity)
            THEN TRY_CAST(t.quantity AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(t.invoicedate,
                                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?')
             AND t.invoicedate NOT LIKE '0000%'
            THEN TRY_CAST(t.invoicedate AS TIMESTAMP) END AS invoice_at,
       TRY_CAST(round(t.unitprice, 4) AS DECIMAL(18, 4)) AS unit_price_gbp,
       CASE WHEN t.customerid = trunc(t.customerid)
            THEN TRY_CAST(t.customerid AS BIGINT) END AS customer_id,
       CASE WHEN t.country = '' THEN ''
            WHEN title IN ('Eire', 'Usa', 'Uae') THEN upper(title) ELSE title END AS country,
       raw.received_at,
       struct_pack(raw.invoiceno, raw.stockcode, raw.description, raw.quantity, raw.invoicedate,
                   raw.unitprice, raw.customerid, raw.country) AS source
FROM titled AS t JOIN invoice_lines AS raw USING (source_row)
