-- uses: clean_lines
SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(description, '') AS description,
                  nullif(country, '') AS country)
FROM clean_lines
