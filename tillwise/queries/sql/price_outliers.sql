-- uses: stored_sales
WITH priced AS (
    SELECT * FROM stored_sales WHERE unit_price_gbp > 0
), usual AS (
    SELECT product_code, median(unit_price_gbp::DECIMAL(28, 5)) AS middle FROM priced GROUP BY ALL
)
SELECT sale_line_id, product_code, unit_price_gbp, middle::DOUBLE AS median_price_gbp,
       unit_price_gbp / middle AS price_ratio,
       if(unit_price_gbp > middle, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_code)
WHERE unit_price_gbp > 5 * middle OR 5 * unit_price_gbp::DECIMAL(28, 4) < middle
