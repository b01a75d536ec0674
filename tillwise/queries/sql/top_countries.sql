-- uses: country_performance
SELECT row_number() OVER (ORDER BY revenue_gbp DESC, country)::INTEGER AS place, *,
       revenue_gbp / nullif(sum(revenue_gbp) OVER (), 0) AS revenue_share
FROM country_performance
QUALIFY place <= 10
