-- uses: file_header_check
WITH files AS (
    SELECT delivery_id, regexp_split_to_array(csv_text, '\r?\n') AS lines
    FROM invoice_files JOIN file_header_check USING (delivery_id)
    WHERE accepted
), lines AS (
    SELECT delivery_id, string_split(regexp_replace(lines[1], '^\x{FEFF}', ''), ',') AS header,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
               AND len(written) = len(header) AS well_formed
    FROM lines
    WHERE line_no > 1 AND line != ''
), unquoted AS (
    SELECT *, if(well_formed, list_transform(written, lambda field:
                  nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')), NULL)
               AS fields
    FROM cut
)
SELECT delivery_id, line_no, well_formed,
       fields[list_position(header, 'InvoiceNo')] AS invoiceno,
       fields[list_position(header, 'StockCode')] AS stockcode,
       fields[list_position(header, 'Description')] AS description,
       fields[list_position(header, 'Quantity')] AS quantity,
       fields[list_position(header, 'InvoiceDate')] AS invoicedate,
       fields[list_position(header, 'UnitPrice')] AS unitprice,
       fields[list_position(header, 'CustomerID')] AS customerid,
       fields[list_position(header, 'Country')] AS country
FROM unquoted
