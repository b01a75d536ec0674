-- uses: past_rfm_scores, quarter_ends
WITH moves AS (
    SELECT snapshot_date, monetary_gbp, segment AS to_segment,
           lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY snapshot_date)
               AS from_segment
    FROM past_rfm_scores JOIN quarter_ends USING (snapshot_date)
)
SELECT snapshot_date, from_segment, to_segment,
       count(*) AS customers, sum(monetary_gbp) AS monetary_gbp
FROM moves
GROUP BY ALL
