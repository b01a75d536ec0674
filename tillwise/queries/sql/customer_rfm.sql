-- uses: distinct_lines
WITH measures AS (
    SELECT customer_id, max(invoice_at) AS last_purchase_at,
           count(DISTINCT invoice_no) AS frequency,
           sum(quantity * unit_price_gbp::DECIMAL(28, 4)) AS monetary_gbp,
           (snapshot_date - max(invoice_at)::DATE)::INTEGER AS recency_days,
           snapshot_date
    FROM (SELECT *, max(invoice_at) OVER ()::DATE + 1 AS snapshot_date FROM distinct_lines)
    WHERE revenue_eligible AND quantity > 0 AND customer_id IS NOT NULL
    GROUP BY customer_id, snapshot_date
), quartiles AS (
    SELECT *,
           5 - ceil(2 * (rank() OVER r + count(*) OVER r) / count(*) OVER everyone)::INTEGER
               AS r_score,
           ceil(2 * (rank() OVER f + count(*) OVER f) / count(*) OVER everyone)::INTEGER AS f_score,
           ceil(2 * (rank() OVER m + count(*) OVER m) / count(*) OVER everyone)::INTEGER AS m_score
    FROM measures
    WINDOW everyone AS (PARTITION BY snapshot_date),
           r AS (PARTITION BY snapshot_date ORDER BY recency_days),
           f AS (PARTITION BY snapshot_date ORDER BY frequency),
           m AS (PARTITION BY snapshot_date ORDER BY monetary_gbp)
)
SELECT * EXCLUDE snapshot_date,
       concat(r_score, f_score, m_score) AS rfm_score,
       CASE WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
            WHEN least(r_score, f_score) >= 3 THEN 'Loyal'
            WHEN r_score >= 3 THEN 'Recent customers'
            WHEN f_score >= 3 THEN 'At risk'
            ELSE 'Occasional / inactive' END AS segment,
       snapshot_date
FROM quartiles
