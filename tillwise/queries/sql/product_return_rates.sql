WITH units AS (
    SELECT product_code,
           sum(if(quantity > 0 AND revenue_eligible, quantity, 0))::BIGINT AS purchased_units,
           -sum(if(quantity < 0 AND is_cancelled, quantity, 0))::BIGINT AS cancelled_units,
           -sum(if(quantity < 0 AND NOT is_cancelled AND revenue_eligible, quantity, 0))::BIGINT
               AS returned_units,
           -sum(if(quantity < 0 AND NOT is_cancelled AND NOT revenue_eligible, quantity, 0))::BIGINT
               AS written_down_units
    FROM fact_sales_line
    GROUP BY product_code
)
SELECT *, returned_units / nullif(purchased_units, 0) AS return_rate,
       cancelled_units / nullif(purchased_units, 0) AS cancellation_rate
FROM units
