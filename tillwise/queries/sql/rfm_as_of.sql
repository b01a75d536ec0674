-- uses: past_rfm_scores
SELECT * FROM past_rfm_scores WHERE snapshot_date = DATE '2023-07-01'
