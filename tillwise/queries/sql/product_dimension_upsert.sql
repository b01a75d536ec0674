WITH offered AS (
    SELECT product_code, product_description AS description
    FROM staged_products
    WHERE product_code IS NOT NULL AND product_description IS NOT NULL
    GROUP BY product_code, product_description
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, description) = 1
)
SELECT product_code, coalesce(description, stored.product_description) AS product_description,
       stored.product_description AS previous_description,
       CASE WHEN stored.product_code IS NULL THEN 'inserted'
            WHEN description != stored.product_description THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM dim_product AS stored FULL JOIN offered USING (product_code)
