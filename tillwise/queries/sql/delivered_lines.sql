-- uses: file_header_check, scan_raw_files
-- The lines of each file's current delivery, numbered.
SELECT row_number() OVER (ORDER BY delivery_id, line_no) AS source_row, file_name, lines.*
FROM scan_raw_files AS lines JOIN file_header_check USING (delivery_id)
WHERE is_current
