-- uses: typed_lines
SELECT * EXCLUDE (received_at, source) FROM typed_lines
