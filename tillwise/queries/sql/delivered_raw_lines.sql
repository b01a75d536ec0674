-- uses: delivered_lines
SELECT * EXCLUDE (file_name, delivery_id, line_no, well_formed), NULL AS received_at
FROM delivered_lines
