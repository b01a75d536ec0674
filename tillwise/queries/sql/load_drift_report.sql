-- uses: star_schema_build
WITH lines AS (
    SELECT *, 0 AS is_new FROM fact_sales_line UNION ALL SELECT *, 1 FROM star_schema_build
), names AS (
    SELECT unnest(['quantity', 'unit_price_gbp', 'line_revenue_gbp', 'product_code', 'customer_id',
                   'country']) AS column_name,
           unnest(range(1, 7)) AS place
), tallies AS (
    SELECT place, [quantity, unit_price_gbp, line_revenue_gbp][place] AS number,
           [NULL, NULL, NULL, product_code, customer_id::TEXT, country][place] AS label,
           sum(1 - is_new) AS stored, sum(is_new) AS new
    FROM lines, names
    GROUP BY ALL
), gaps AS (
    SELECT *,
           abs(if(place <= 3, sum(stored) OVER below, stored) / nullif(sum(stored) OVER whole, 0)
               - if(place <= 3, sum(new) OVER below, new) / nullif(sum(new) OVER whole, 0)) AS gap
    FROM tallies
    WINDOW whole AS (PARTITION BY place), below AS (PARTITION BY place ORDER BY number)
)
SELECT column_name, count(*) FILTER (stored > 0) AS stored_values,
       count(*) FILTER (new > 0) AS new_values,
       coalesce(sum(new) FILTER (stored = 0), 0)::BIGINT AS unseen_lines,
       if(place <= 3, max(gap), sum(gap) / 2) AS distance
FROM names LEFT JOIN gaps USING (place)
GROUP BY column_name, place
