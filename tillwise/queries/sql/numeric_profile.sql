-- uses: distinct_lines
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(['quantity', 'unit_price_gbp', 'line_revenue_gbp'])::DOUBLE
             FROM distinct_lines)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value,
       stddev_samp(cell) AS std_value, min(cell) AS min_value,
       quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.9) AS p90,
       quantile_cont(cell, 0.99) AS p99, max(cell) AS max_value
FROM (VALUES ('quantity'), ('unit_price_gbp'), ('line_revenue_gbp')) AS names (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
