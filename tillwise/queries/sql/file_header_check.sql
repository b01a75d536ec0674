WITH headers AS (
    SELECT *,
           regexp_replace(regexp_split_to_array(csv_text, '\r?\n')[1], '^\x{FEFF}', '')
               AS first_line,
           if(first_line != '', string_split(first_line, ','), []) AS names,
           ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
            'CustomerID', 'Country'] AS required
    FROM invoice_files
), compared AS (
    SELECT *,
           list_filter(required, lambda name: name NOT IN names) AS missing,
           list_distinct(list_filter(names, lambda name: name NOT IN required)) AS extra,
    FROM headers
)
SELECT delivery_id, file_name,
       coalesce(array_to_string(list_sort(missing), ', '), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ', '), '') AS extra_columns,
       missing = [] AS accepted,
       accepted AND row_number() OVER (PARTITION BY file_name, accepted
                                       ORDER BY received_at DESC, delivery_id DESC) = 1
           AS is_current
FROM compared
