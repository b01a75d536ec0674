-- uses: customer_revenue
SELECT * FROM customer_revenue
QUALIFY row_number() OVER (ORDER BY revenue_gbp DESC, customer_id) <= ceil(count(*) OVER () / 4)
