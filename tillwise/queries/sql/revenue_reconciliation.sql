-- uses: valid_lines
WITH sorted AS (
    SELECT date_trunc('month', invoice_at)::DATE AS month, face_value,
           CASE WHEN copy_no > 1 THEN 'duplicate' WHEN is_cancelled THEN 'cancelled'
                WHEN unit_price_gbp <= 0 THEN 'unpriced' WHEN quantity < 0 THEN 'return'
                ELSE 'purchase' END AS kind
    FROM valid_lines
)
SELECT month, sum(face_value) AS face_value_gbp,
       sum(if(kind = 'duplicate', face_value, 0)) AS duplicates_gbp,
       sum(if(kind = 'cancelled', face_value, 0)) AS cancelled_gbp,
       sum(if(kind = 'unpriced', face_value, 0)) AS unpriced_gbp,
       sum(if(kind = 'return', face_value, 0)) AS returns_gbp,
       sum(if(kind = 'purchase', face_value, 0)) AS purchases_gbp,
       purchases_gbp + returns_gbp AS net_revenue_gbp
FROM sorted
GROUP BY month
