-- uses: distinct_lines
SELECT * EXCLUDE source_row FROM distinct_lines
