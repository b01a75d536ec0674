-- uses: valid_lines
SELECT * EXCLUDE (received_at, source, face_value, copy_no, first_received_at)
FROM valid_lines
WHERE copy_no = 1
