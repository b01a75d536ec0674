-- uses: product_performance
SELECT row_number() OVER (ORDER BY revenue_gbp DESC, product_code, description)::INTEGER AS place, *
FROM product_performance
QUALIFY place <= 10
