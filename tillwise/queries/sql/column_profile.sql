-- uses: clean_lines
WITH columns AS (
    SELECT count(*) AS row_count,
           {'kind': typeof(any_value(COLUMNS(* EXCLUDE source_row))),
            'filled': count(COLUMNS(* EXCLUDE source_row))}
    FROM clean_lines
)
SELECT column_name,
       CASE found.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                       WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                       ELSE lower(found.kind) END AS data_type,
       row_count, row_count - found.filled AS null_count
FROM (UNPIVOT columns ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE found)
